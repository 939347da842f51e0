-- clean_people: DuckDB statement of what the query returns.
WITH clean_people AS (
    SELECT nconst, primaryName, CASE WHEN regexp_full_match(trim(birthYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(birthYear) AS INTEGER) END AS birthYear, CASE WHEN regexp_full_match(trim(deathYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(deathYear) AS INTEGER) END AS deathYear
    FROM name_basics WHERE primaryName IS NOT NULL
)
SELECT * FROM clean_people
