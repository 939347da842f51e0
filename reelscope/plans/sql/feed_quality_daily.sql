-- feed_quality_daily: DuckDB statement of what the query returns.
WITH feed AS (
    SELECT eventId, tconst, averageRating, numVotes,
           CAST(snapshotAt AS TIMESTAMP) AS snapshotAt, CAST(receivedAt AS TIMESTAMP) AS receivedAt,
           CAST(CAST(snapshotAt AS TIMESTAMP) AS DATE) AS day
    FROM rating_feed
),
per_event AS (
    SELECT day, eventId, count(*) AS copies, min(receivedAt) AS firstArrival, min(snapshotAt) AS snapshotAt,
           max(CASE WHEN averageRating IS NULL THEN 1 ELSE 0 END) AS nullRating,
           max(CASE WHEN numVotes IS NULL THEN 1 ELSE 0 END) AS nullVotes
    FROM feed GROUP BY day, eventId
),
titles AS (SELECT day, count(DISTINCT tconst) AS titles FROM feed GROUP BY day)
SELECT p.day, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(copies) - count(*) AS BIGINT) AS redeliveries,
       CAST(count(*) FILTER (WHERE firstArrival >= snapshotAt + INTERVAL 2 DAY) AS BIGINT) AS lateEvents,
       CAST(sum(nullRating) AS BIGINT) AS nullRating, CAST(sum(nullVotes) AS BIGINT) AS nullVotes,
       CAST(any_value(t.titles) AS BIGINT) AS titles
FROM per_event p JOIN titles t ON p.day = t.day GROUP BY p.day
