-- Runs of successive dumps that hold a title with the same values, by numbering the dumps.
WITH days AS (
    SELECT dumpDate, row_number() OVER (ORDER BY dumpDate) AS n, lead(dumpDate) OVER (ORDER BY dumpDate) AS following
    FROM (SELECT DISTINCT dumpDate FROM title_dumps)
), titles AS (
    SELECT DISTINCT tconst, dumpDate, titleType, primaryTitle, startYear, endYear, runtimeMinutes, genres FROM title_dumps
), runs AS (
    SELECT t.*, d.n, d.following, d.n - row_number() OVER (
        PARTITION BY tconst, titleType, primaryTitle, startYear, endYear, runtimeMinutes, genres ORDER BY d.n) AS run
    FROM titles t JOIN days d USING (dumpDate)
)
SELECT tconst, min(dumpDate) AS validFrom, arg_max(struct_pack(f := following), n).f AS validTo,
       titleType, primaryTitle, startYear, endYear, runtimeMinutes, genres
FROM runs
GROUP BY tconst, titleType, primaryTitle, startYear, endYear, runtimeMinutes, genres, run
