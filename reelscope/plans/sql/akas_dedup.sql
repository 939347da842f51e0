-- akas_dedup: DuckDB statement of what the query returns.
WITH a AS (SELECT DISTINCT * FROM title_akas)
SELECT titleId, CASE WHEN regexp_full_match(trim(ordering), '[+-]?[0-9]+') THEN TRY_CAST(trim(ordering) AS INTEGER) END AS ordering, title, NULLIF(upper(trim(region)), '') AS region, language, types, attributes, isOriginalTitle FROM a
