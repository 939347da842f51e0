-- posthumous_releases: DuckDB statement of what the query returns.
WITH director_credits AS (
    SELECT tconst, unnest(string_split(directors, ',')) AS director
    FROM title_crew WHERE directors IS NOT NULL
)
SELECT DISTINCT c.tconst, c.director, b.titleType, CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS startYear, CASE WHEN regexp_full_match(trim(n.deathYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(n.deathYear) AS INTEGER) END AS deathYear,
       CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END - CASE WHEN regexp_full_match(trim(n.deathYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(n.deathYear) AS INTEGER) END AS yearsAfter
FROM director_credits c JOIN title_basics b ON c.tconst = b.tconst JOIN name_basics n ON c.director = n.nconst
WHERE CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END > CASE WHEN regexp_full_match(trim(n.deathYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(n.deathYear) AS INTEGER) END
