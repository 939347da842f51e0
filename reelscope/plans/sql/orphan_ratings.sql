-- orphan_ratings: DuckDB statement of what the query returns.
SELECT tconst, CAST(count(*) AS BIGINT) AS rows FROM title_ratings WHERE tconst NOT IN (SELECT tconst FROM title_basics) GROUP BY tconst
