-- ratings_feed_dedup: DuckDB statement of what the query returns.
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
)
SELECT eventId, tconst, averageRating, numVotes, snapshotAt, receivedAt FROM events
