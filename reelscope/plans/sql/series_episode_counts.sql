-- series_episode_counts: DuckDB statement of what the query returns.
WITH e AS (SELECT parentTconst, CAST(count(*) AS BIGINT) AS totalEpisodes FROM title_episode GROUP BY parentTconst)
SELECT * FROM e
