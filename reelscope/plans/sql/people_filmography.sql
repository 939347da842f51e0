-- people_filmography: DuckDB statement of what the query returns.
WITH i AS (SELECT DISTINCT nconst, unnest(string_split(knownForTitles, ',')) AS tconst FROM name_basics WHERE knownForTitles IS NOT NULL)
SELECT i.nconst, i.tconst, b.tconst IS NOT NULL AS found, b.titleType, b.primaryTitle, CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS startYear FROM i LEFT JOIN title_basics b ON i.tconst = b.tconst WHERE i.tconst <> ''
