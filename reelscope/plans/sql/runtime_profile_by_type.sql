-- runtime_profile_by_type: DuckDB statement of what the query returns.
WITH r AS (SELECT titleType, CASE WHEN regexp_full_match(trim(runtimeMinutes), '[+-]?[0-9]+') THEN TRY_CAST(trim(runtimeMinutes) AS INTEGER) END AS rt FROM title_basics),
c AS (
    SELECT titleType, rt, count(*) AS c FROM r WHERE rt IS NOT NULL GROUP BY ALL
),
s AS (
    SELECT *, sum(c) OVER (PARTITION BY titleType ORDER BY rt) / sum(c) OVER (PARTITION BY titleType) AS share,
           sum(c) OVER (PARTITION BY titleType) AS n FROM c
)
SELECT titleType, CAST(any_value(n) AS BIGINT) AS titles, min(rt) AS minRuntime,
       min(rt) FILTER (WHERE share >= 0.5) AS median, min(rt) FILTER (WHERE share >= 0.9) AS p90,
       max(rt) AS maxRuntime, sum(rt * c) / sum(c) AS meanRuntime
FROM s GROUP BY titleType
