-- title_market_reach: DuckDB statement of what the query returns.
WITH loc AS (
    SELECT titleId, ordering, title, language, NULLIF(upper(trim(region)), '') AS region
    FROM title_akas WHERE isOriginalTitle = '0' AND NULLIF(upper(trim(region)), '') IS NOT NULL
)
SELECT titleId, CAST(count(DISTINCT region) AS BIGINT) AS markets, CAST(count(DISTINCT language) AS BIGINT) AS languages,
       CAST(count(DISTINCT ordering) AS BIGINT) AS akaRows FROM loc GROUP BY titleId
