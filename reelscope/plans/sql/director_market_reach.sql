-- director_market_reach: DuckDB statement of what the query returns.
WITH director_credits AS (
    SELECT tconst, unnest(string_split(directors, ',')) AS director
    FROM title_crew WHERE directors IS NOT NULL
),
loc AS (
    SELECT titleId, ordering, title, language, NULLIF(upper(trim(region)), '') AS region
    FROM title_akas WHERE isOriginalTitle = '0' AND NULLIF(upper(trim(region)), '') IS NOT NULL
),
pairs AS (
    SELECT DISTINCT c.tconst, c.director FROM director_credits c JOIN title_basics b ON b.tconst = c.tconst WHERE b.titleType = 'movie'
)
SELECT p.director, CAST(count(DISTINCT p.tconst) AS BIGINT) AS movies,
       CAST(count(DISTINCT l.titleId) AS BIGINT) AS localizedMovies, CAST(count(DISTINCT l.region) AS BIGINT) AS markets
FROM pairs p LEFT JOIN loc l ON p.tconst = l.titleId GROUP BY p.director HAVING count(DISTINCT p.tconst) >= 5
