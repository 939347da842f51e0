WITH first_copies AS (
    SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY eventId ORDER BY receivedAt) = 1
), closes AS (
    SELECT tconst, CAST(snapshotAt AS DATE) AS day, averageRating FROM first_copies
    QUALIFY row_number() OVER (PARTITION BY tconst, CAST(snapshotAt AS DATE) ORDER BY receivedAt DESC, eventId DESC) = 1
), levels AS (
    SELECT c.tconst, c.day, any_value(c.averageRating) AS own,
           avg(o.averageRating) FILTER (o.day <= c.day - 7) AS oldLevel, count(*) FILTER (o.day <= c.day - 7) AS oldN,
           avg(o.averageRating) FILTER (o.day > c.day - 7) AS newLevel, count(*) FILTER (o.day > c.day - 7) AS newN
    FROM closes c JOIN closes o ON o.tconst = c.tconst AND o.day BETWEEN c.day - 13 AND c.day
    WHERE c.averageRating IS NOT NULL AND o.averageRating IS NOT NULL
    GROUP BY c.tconst, c.day
), directed AS (
    SELECT *, CASE WHEN oldN >= 3 AND newN >= 3 AND abs(round(newLevel - oldLevel, 9)) >= 0.1
                   THEN sign(newLevel - oldLevel) ELSE 0 END AS direction
    FROM levels
)
SELECT tconst, day, oldLevel, newLevel, newLevel - oldLevel AS shift
FROM directed
QUALIFY direction <> 0 AND direction <> coalesce(lag(direction) OVER (PARTITION BY tconst ORDER BY day), 0)
