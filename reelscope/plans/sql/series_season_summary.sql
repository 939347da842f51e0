-- series_season_summary: DuckDB statement of what the query returns.
WITH e AS (SELECT parentTconst, CASE WHEN regexp_full_match(trim(seasonNumber), '[+-]?[0-9]+') THEN TRY_CAST(trim(seasonNumber) AS INTEGER) END AS season, CASE WHEN regexp_full_match(trim(episodeNumber), '[+-]?[0-9]+') THEN TRY_CAST(trim(episodeNumber) AS INTEGER) END AS ep FROM title_episode)
SELECT parentTconst, season, CAST(count(*) AS BIGINT) AS episodes, CAST(count(ep) AS BIGINT) AS numbered, max(ep) AS maxEpisode, CAST(count(DISTINCT ep) AS BIGINT) AS distinctNumbers FROM e GROUP BY ALL
