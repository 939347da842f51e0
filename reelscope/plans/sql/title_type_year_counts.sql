-- title_type_year_counts: DuckDB statement of what the query returns.
SELECT titleType, CASE WHEN regexp_full_match(trim(startYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(startYear) AS INTEGER) END AS startYear, CAST(count(*) AS BIGINT) AS titles,
       CAST(count(genres) AS BIGINT) AS withGenres, CAST(count(*) FILTER (WHERE isAdult = '1') AS BIGINT) AS adult
FROM title_basics GROUP BY ALL
