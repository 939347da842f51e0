-- long_running_series_by_decade: DuckDB statement of what the query returns.
WITH clean_ratings AS (
    SELECT tconst, CASE WHEN regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS averageRating, CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS numVotes
    FROM title_ratings
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
episodes AS (
    SELECT parentTconst, CAST(count(*) AS BIGINT) AS totalEpisodes FROM title_episode GROUP BY parentTconst
),
profile AS (
    SELECT b.tconst, CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS startYear, r.averageRating, r.numVotes,
           CAST(e.totalEpisodes AS DOUBLE) / NULLIF(
               (CASE WHEN b.endYear IS NULL THEN 2024 ELSE CASE WHEN regexp_full_match(trim(b.endYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.endYear) AS INTEGER) END END) - CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END + 1, 0)
               AS avgEpisodesPerYear,
           (CASE WHEN b.endYear IS NULL THEN 2024 ELSE CASE WHEN regexp_full_match(trim(b.endYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.endYear) AS INTEGER) END END) - CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END + 1 AS numYears
    FROM title_basics b
    JOIN clean_ratings r ON b.tconst = r.tconst
    LEFT JOIN episodes e ON b.tconst = e.parentTconst
    WHERE b.titleType = 'tvSeries' AND b.startYear IS NOT NULL
)
SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS series,
       CAST(count(*) FILTER (WHERE numYears >= 3 AND avgEpisodesPerYear >= 10) AS BIGINT) AS eligible,
       avg(averageRating) AS avgRating, avg(avgEpisodesPerYear) AS avgEpisodesPerYear
FROM profile WHERE startYear IS NOT NULL GROUP BY 1
