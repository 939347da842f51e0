-- namesake_people: DuckDB statement of what the query returns.
SELECT lower(trim(primaryName)) AS nameKey, CAST(count(DISTINCT nconst) AS BIGINT) AS people,
       CAST(count(DISTINCT primaryName) AS BIGINT) AS spellings
FROM name_basics WHERE primaryName IS NOT NULL GROUP BY 1 HAVING count(DISTINCT nconst) >= 2
