-- dangling_person_refs: DuckDB statement of what the query returns.
WITH refs AS (
    SELECT 'director' AS role, tconst, unnest(string_split(directors, ',')) AS nconst FROM title_crew WHERE directors IS NOT NULL
    UNION ALL
    SELECT 'writer' AS role, tconst, unnest(string_split(writers, ',')) AS nconst FROM title_crew WHERE writers IS NOT NULL
)
SELECT role, nconst, CAST(count(DISTINCT tconst) AS BIGINT) AS titles FROM refs WHERE nconst <> '' AND nconst NOT IN (SELECT nconst FROM name_basics) GROUP BY role, nconst
