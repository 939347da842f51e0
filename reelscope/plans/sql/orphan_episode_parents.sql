-- orphan_episode_parents: DuckDB statement of what the query returns.
WITH p AS (SELECT parentTconst, CAST(count(*) AS BIGINT) AS episodes FROM title_episode GROUP BY parentTconst)
SELECT p.parentTconst, b.titleType AS parentType, p.episodes FROM p LEFT JOIN title_basics b ON p.parentTconst = b.tconst WHERE b.tconst IS NULL OR b.titleType IS NULL OR b.titleType NOT IN ('tvSeries', 'tvMiniSeries')
