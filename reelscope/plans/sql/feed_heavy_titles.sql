-- feed_heavy_titles: DuckDB statement of what the query returns.
WITH n AS (SELECT count(*) AS n FROM rating_feed)
SELECT tconst, CAST(count(*) AS BIGINT) AS rowsApprox, count(*) / any_value(n.n) AS share
FROM rating_feed, n GROUP BY tconst HAVING count(*) >= 0.01 * any_value(n.n)
