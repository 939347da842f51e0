-- ratings_current_upsert: DuckDB statement of what the query returns.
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
feed AS (
    SELECT eventId, tconst, averageRating, numVotes,
           CAST(snapshotAt AS TIMESTAMP) AS snapshotAt, CAST(receivedAt AS TIMESTAMP) AS receivedAt
    FROM rating_feed
),
events AS (
    SELECT eventId,
           arg_min_null(tconst, receivedAt) AS tconst, arg_min_null(averageRating, receivedAt) AS averageRating,
           arg_min_null(numVotes, receivedAt) AS numVotes, arg_min_null(snapshotAt, receivedAt) AS snapshotAt,
           min(receivedAt) AS receivedAt
    FROM feed GROUP BY eventId
),
winner AS (
    SELECT tconst, arg_max_null(averageRating, (snapshotAt, receivedAt, eventId)) AS averageRating,
           arg_max_null(numVotes, (snapshotAt, receivedAt, eventId)) AS numVotes
    FROM events GROUP BY tconst
)
SELECT coalesce(w.tconst, b.tconst) AS tconst, coalesce(w.averageRating, b.averageRating) AS averageRating,
       CAST(coalesce(w.numVotes, b.numVotes) AS BIGINT) AS numVotes,
       CASE WHEN w.tconst IS NOT NULL THEN 'feed' ELSE 'base' END AS source
FROM best_rating b FULL OUTER JOIN winner w ON b.tconst = w.tconst
