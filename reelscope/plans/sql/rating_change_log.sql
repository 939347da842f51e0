-- rating_change_log: DuckDB statement of what the query returns.
WITH feed AS (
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
closes AS (
    SELECT tconst, CAST(snapshotAt AS DATE) AS day,
           arg_max_null(averageRating, (receivedAt, eventId)) AS averageRating,
           arg_max_null(numVotes, (receivedAt, eventId)) AS numVotes,
           CAST(count(*) AS BIGINT) AS snapshots
    FROM events GROUP BY tconst, CAST(snapshotAt AS DATE)
),
prev AS (
    SELECT tconst, day, averageRating,
           lag(day) OVER (PARTITION BY tconst ORDER BY day) AS previousDay,
           lag(averageRating) OVER (PARTITION BY tconst ORDER BY day) AS previousRating
    FROM closes WHERE averageRating IS NOT NULL
)
SELECT tconst, day, previousDay, previousRating, averageRating AS newRating, averageRating - previousRating AS delta FROM prev WHERE previousRating IS NOT NULL AND averageRating <> previousRating
