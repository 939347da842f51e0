-- region_localization_coverage: DuckDB statement of what the query returns.
WITH loc AS (
    SELECT titleId, ordering, title, language, NULLIF(upper(trim(region)), '') AS region
    FROM title_akas WHERE isOriginalTitle = '0' AND NULLIF(upper(trim(region)), '') IS NOT NULL
),
movies AS (SELECT DISTINCT tconst FROM title_basics WHERE titleType = 'movie')
SELECT region, CAST(count(*) AS BIGINT) AS akaRows, CAST(count(DISTINCT titleId) AS BIGINT) AS titles,
       CAST(count(DISTINCT m.tconst) AS BIGINT) AS movies,
       count(DISTINCT m.tconst) / NULLIF((SELECT count(*) FROM movies), 0) AS movieShare
FROM loc LEFT JOIN movies m ON loc.titleId = m.tconst GROUP BY region
