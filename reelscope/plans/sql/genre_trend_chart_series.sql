-- genre_trend_chart_series: DuckDB statement of what the query returns.
SELECT CAST(row_number() OVER (ORDER BY bestIncrease DESC NULLS LAST, genre ASC) AS INTEGER) AS position, genre, bestIncrease
FROM (WITH clean_ratings AS (
    SELECT tconst, CASE WHEN regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS averageRating, CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS numVotes
    FROM title_ratings
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
),
movie_genres AS (
    SELECT b.tconst, unnest(string_split(b.genres, ',')) AS genre, CASE WHEN regexp_full_match(trim(b.startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(b.startYear) AS INTEGER) END AS startYear,
           r.averageRating, r.numVotes
    FROM title_basics b JOIN clean_ratings r ON b.tconst = r.tconst
    WHERE b.titleType = 'movie' AND b.startYear IS NOT NULL AND b.genres IS NOT NULL
      AND r.numVotes >= 1000
),
year_stats AS (
    SELECT genre, startYear, avg(averageRating) AS yearAvgRating,
           CAST(count(*) AS BIGINT) AS numMovies, avg(numVotes) AS avgVotes
    FROM movie_genres
    WHERE genre IN (SELECT genre FROM movie_genres GROUP BY genre HAVING count(*) >= 500)
    GROUP BY genre, startYear
),
rolling AS (
    SELECT genre, startYear, yearAvgRating,
           avg(yearAvgRating) OVER (PARTITION BY genre ORDER BY startYear ASC NULLS FIRST
                                    ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS currentRollingAvg,
           avg(yearAvgRating) OVER (PARTITION BY genre ORDER BY startYear ASC NULLS FIRST
                                    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS previousRollingAvg
    FROM year_stats
),
trends AS (
    SELECT genre,
           CAST(ROUND(CAST(avg(yearAvgRating) AS DECIMAL(20,9)), 2) AS DOUBLE) AS allTimeAvgRating,
           arg_max(startYear, (CAST(CAST(currentRollingAvg - previousRollingAvg AS DECIMAL(20,9)) AS DOUBLE), -startYear))
               FILTER (WHERE previousRollingAvg IS NOT NULL) AS bestYear,
           arg_max(currentRollingAvg - previousRollingAvg, (CAST(CAST(currentRollingAvg - previousRollingAvg AS DECIMAL(20,9)) AS DOUBLE), -startYear))
               FILTER (WHERE previousRollingAvg IS NOT NULL) AS bestInc,
           count(*) FILTER (WHERE previousRollingAvg IS NOT NULL) AS steps
    FROM rolling GROUP BY genre
)
SELECT genre, allTimeAvgRating, CAST(bestYear AS VARCHAR) || '-' || CAST(bestYear + 9 AS VARCHAR) AS bestPeriod, CAST(ROUND(CAST(bestInc AS DECIMAL(20,9)), 2) AS DOUBLE) AS bestIncrease FROM trends WHERE steps > 0 ORDER BY bestIncrease DESC NULLS LAST, genre ASC LIMIT 3) AS report
