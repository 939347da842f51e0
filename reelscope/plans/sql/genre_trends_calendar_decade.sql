-- genre_trends_calendar_decade: DuckDB statement of what the query returns.
WITH clean_ratings AS (
    SELECT tconst, CASE WHEN regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS averageRating, CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS numVotes
    FROM title_ratings
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
movie_genres AS (
    SELECT b.tconst, unnest(string_split(b.genres, ',')) AS genre, CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS startYear,
           r.averageRating, r.numVotes
    FROM title_basics b JOIN clean_ratings r ON b.tconst = r.tconst
    WHERE b.titleType = 'movie' AND b.startYear IS NOT NULL AND b.genres IS NOT NULL AND r.numVotes >= 1000
),
year_stats AS (
    SELECT genre, startYear, avg(averageRating) AS y FROM movie_genres
    WHERE genre IN (SELECT genre FROM movie_genres GROUP BY genre HAVING count(*) >= 500)
    GROUP BY genre, startYear
),
rolling AS (
    SELECT genre, startYear,
           avg(y) OVER (PARTITION BY genre ORDER BY startYear RANGE BETWEEN 9 PRECEDING AND CURRENT ROW) AS cur,
           avg(y) OVER (PARTITION BY genre ORDER BY startYear RANGE BETWEEN 19 PRECEDING AND 10 PRECEDING) AS prev
    FROM year_stats WHERE startYear IS NOT NULL
),
best AS (
    SELECT genre,
           arg_max(startYear, (CAST(CAST(cur - prev AS DECIMAL(20,9)) AS DOUBLE), -startYear)) FILTER (WHERE prev IS NOT NULL) AS yr,
           arg_max(prev, (CAST(CAST(cur - prev AS DECIMAL(20,9)) AS DOUBLE), -startYear)) FILTER (WHERE prev IS NOT NULL) AS p,
           arg_max(cur, (CAST(CAST(cur - prev AS DECIMAL(20,9)) AS DOUBLE), -startYear)) FILTER (WHERE prev IS NOT NULL) AS c,
           count(*) FILTER (WHERE prev IS NOT NULL) AS steps
    FROM rolling GROUP BY genre
)
SELECT genre, CAST(yr - 9 AS VARCHAR) || '-' || CAST(yr AS VARCHAR) AS decade,
       CAST(ROUND(CAST(p AS DECIMAL(20,9)), 2) AS DOUBLE) AS previousDecadeAvg, CAST(ROUND(CAST(c AS DECIMAL(20,9)), 2) AS DOUBLE) AS decadeAvg, CAST(ROUND(CAST(c - p AS DECIMAL(20,9)), 2) AS DOUBLE) AS increase
FROM best WHERE steps > 0
