-- life_span_anomalies: DuckDB statement of what the query returns.
WITH p AS (SELECT nconst, birthYear AS b, deathYear AS d, CASE WHEN regexp_full_match(trim(birthYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(birthYear) AS INTEGER) END AS pb, CASE WHEN regexp_full_match(trim(deathYear), '[+-]?[0-9]+') THEN TRY_CAST(trim(deathYear) AS INTEGER) END AS pd FROM name_basics)
SELECT nconst, pb AS birthYear, pd AS deathYear,
       CASE WHEN b IS NOT NULL AND pb IS NULL THEN 'bad_birth'
            WHEN d IS NOT NULL AND pd IS NULL THEN 'bad_death'
            WHEN pd < pb THEN 'death_before_birth' END AS problem
FROM p WHERE (b IS NOT NULL AND pb IS NULL) OR (d IS NOT NULL AND pd IS NULL) OR pd < pb
