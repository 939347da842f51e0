-- title_text_issues: DuckDB statement of what the query returns.
WITH t AS (
    SELECT tconst, CAST(length(primaryTitle) AS INTEGER) AS length, contains(primaryTitle, '"') AS hasQuote,
           regexp_matches(primaryTitle, '^\s|\s$') AS padded,
           regexp_matches(primaryTitle, '[^\x00-\x7F]') AS nonAscii,
           length(primaryTitle) > 200 AS longText
    FROM title_basics
)
SELECT * FROM t WHERE hasQuote OR padded OR nonAscii OR longText
