-- conflicting_ratings: DuckDB statement of what the query returns.
SELECT tconst, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (coalesce(averageRating, '\N'), averageRating IS NULL, coalesce(numVotes, '\N'), numVotes IS NULL)) AS BIGINT) AS distinctVersions,
       count(DISTINCT (coalesce(averageRating, '\N'), averageRating IS NULL, coalesce(numVotes, '\N'), numVotes IS NULL)) > 1 AS conflicting
FROM title_ratings GROUP BY tconst HAVING count(*) >= 2
