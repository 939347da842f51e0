-- writer_directors: DuckDB statement of what the query returns.
WITH pairs AS (
    SELECT DISTINCT rid, p FROM (
        SELECT row_number() OVER () AS rid, directors, writers FROM title_crew
        WHERE directors IS NOT NULL AND writers IS NOT NULL) t,
        unnest(string_split(directors, ',')) AS d(p)
    WHERE p <> '' AND list_contains(string_split(writers, ','), p)
)
SELECT p AS nconst, n.primaryName, CAST(count(*) AS BIGINT) AS titles FROM pairs LEFT JOIN name_basics n ON p = n.nconst GROUP BY p, n.primaryName
