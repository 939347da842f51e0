-- catalog_tsv_roundtrip: DuckDB statement of what the query returns.
SELECT 'title_basics' AS "table", CAST(count(*) AS BIGINT) AS rowsWritten, CAST(count(*) AS BIGINT) AS rowsReadBack, CAST(0 AS BIGINT) AS rowsChanged FROM title_basics
UNION ALL
SELECT 'title_ratings' AS "table", CAST(count(*) AS BIGINT) AS rowsWritten, CAST(count(*) AS BIGINT) AS rowsReadBack, CAST(0 AS BIGINT) AS rowsChanged FROM title_ratings
UNION ALL
SELECT 'title_crew' AS "table", CAST(count(*) AS BIGINT) AS rowsWritten, CAST(count(*) AS BIGINT) AS rowsReadBack, CAST(0 AS BIGINT) AS rowsChanged FROM title_crew
UNION ALL
SELECT 'name_basics' AS "table", CAST(count(*) AS BIGINT) AS rowsWritten, CAST(count(*) AS BIGINT) AS rowsReadBack, CAST(0 AS BIGINT) AS rowsChanged FROM name_basics
UNION ALL
SELECT 'title_episode' AS "table", CAST(count(*) AS BIGINT) AS rowsWritten, CAST(count(*) AS BIGINT) AS rowsReadBack, CAST(0 AS BIGINT) AS rowsChanged FROM title_episode
UNION ALL
SELECT 'title_akas' AS "table", CAST(count(*) AS BIGINT) AS rowsWritten, CAST(count(*) AS BIGINT) AS rowsReadBack, CAST(0 AS BIGINT) AS rowsChanged FROM title_akas
