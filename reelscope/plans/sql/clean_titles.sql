-- clean_titles: DuckDB statement of what the query returns.
WITH t AS (SELECT tconst, titleType, primaryTitle, CASE WHEN regexp_full_match(trim(startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(startYear) AS INTEGER) END AS startYear, CASE WHEN regexp_full_match(trim(endYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(endYear) AS INTEGER) END AS endYear, genres FROM title_basics WHERE tconst IS NOT NULL)
SELECT * FROM t
