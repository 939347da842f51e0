-- director_credits: DuckDB statement of what the query returns.
WITH director_credits AS (
    SELECT tconst, unnest(string_split(directors, ',')) AS director
    FROM title_crew WHERE directors IS NOT NULL
)
SELECT * FROM director_credits
