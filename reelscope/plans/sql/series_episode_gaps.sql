-- series_episode_gaps: DuckDB statement of what the query returns.
WITH e AS (
    SELECT parentTconst, CASE WHEN regexp_full_match(trim(seasonNumber), '[+-]?[0-9]+') THEN TRY_CAST(trim(seasonNumber) AS INTEGER) END AS season, CASE WHEN regexp_full_match(trim(episodeNumber), '[+-]?[0-9]+') THEN TRY_CAST(trim(episodeNumber) AS INTEGER) END AS ep FROM title_episode
),
per AS (
    SELECT parentTconst, season, max(ep) AS maxEpisode, CAST(count(DISTINCT ep) FILTER (WHERE ep >= 1) AS BIGINT) AS presentNumbers
    FROM e WHERE ep IS NOT NULL GROUP BY parentTconst, season
)
SELECT parentTconst, season, maxEpisode, presentNumbers, CAST(greatest(maxEpisode, 0) - presentNumbers AS BIGINT) AS missing
FROM per WHERE greatest(maxEpisode, 0) - presentNumbers > 0
