WITH first_copies AS (
    SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY eventId ORDER BY receivedAt) = 1
), closes AS (
    SELECT tconst, CAST(snapshotAt AS DATE) AS day, averageRating, numVotes FROM first_copies
    QUALIFY row_number() OVER (PARTITION BY tconst, CAST(snapshotAt AS DATE) ORDER BY receivedAt DESC, eventId DESC) = 1
), asked AS (
    SELECT tconst, unnest([DATE '2026-01-31', DATE '2026-02-28', DATE '2026-03-31']) AS checkpoint
    FROM (SELECT DISTINCT tconst FROM rating_feed)
)
SELECT a.tconst, a.checkpoint,
       arg_max(averageRating, day) FILTER (averageRating IS NOT NULL) AS averageRating,
       max(day) FILTER (averageRating IS NOT NULL) AS ratedOn,
       arg_max(numVotes, day) FILTER (numVotes IS NOT NULL) AS numVotes
FROM asked a LEFT JOIN closes c ON c.tconst = a.tconst AND c.day <= a.checkpoint
GROUP BY a.tconst, a.checkpoint
