-- series_catalog_overview: DuckDB statement of what the query returns.
WITH clean_ratings AS (
    SELECT tconst, CASE WHEN regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS averageRating, CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS numVotes
    FROM title_ratings
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
best_rating AS (
    SELECT tconst,
           arg_max_null(averageRating, (numVotes IS NOT NULL, numVotes, averageRating IS NOT NULL, averageRating)) AS averageRating,
           arg_max_null(numVotes, (numVotes IS NOT NULL, numVotes, averageRating IS NOT NULL, averageRating)) AS numVotes
    FROM clean_ratings GROUP BY tconst
),
eps AS (SELECT parentTconst, count(*) AS episodes, count(DISTINCT CASE WHEN regexp_full_match(trim(seasonNumber), '[+-]?[0-9]+') THEN TRY_CAST(trim(seasonNumber) AS INTEGER) END) AS seasons FROM title_episode GROUP BY parentTconst)
SELECT b.tconst, b.titleType, b.primaryTitle, CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS startYear, CASE WHEN regexp_full_match(trim(b.endYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.endYear) AS INTEGER) END AS endYear,
       b.endYear IS NULL AS running, r.averageRating, r.numVotes,
       CAST(coalesce(e.episodes, 0) AS BIGINT) AS episodes, CAST(coalesce(e.seasons, 0) AS BIGINT) AS seasons
FROM title_basics b LEFT JOIN best_rating r ON b.tconst = r.tconst LEFT JOIN eps e ON b.tconst = e.parentTconst
WHERE b.titleType IN ('tvSeries', 'tvMiniSeries')
