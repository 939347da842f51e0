-- director_rating_floor: DuckDB statement of what the query returns.
WITH clean_ratings AS (
    SELECT tconst, CASE WHEN regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS averageRating, CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS numVotes
    FROM title_ratings
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
director_credits AS (
    SELECT tconst, unnest(string_split(directors, ',')) AS director
    FROM title_crew WHERE directors IS NOT NULL
),
floors AS (
    SELECT c.director, min(r.averageRating) AS minRating
    FROM title_basics b
    JOIN director_credits c ON b.tconst = c.tconst
    JOIN clean_ratings r ON b.tconst = r.tconst
    WHERE b.titleType = 'movie' AND b.genres IS NOT NULL AND NOT contains(b.genres, 'Drama')
    GROUP BY c.director
)
SELECT * FROM floors
