-- catalog_ingest: DuckDB statement of what the query returns.
SELECT 'title_basics' AS "table", CAST(count(*) AS BIGINT) AS rowsRead, CAST(count(*) FILTER (WHERE tconst IS NOT NULL) AS BIGINT) AS rowsWritten FROM title_basics
UNION ALL SELECT 'title_ratings', count(*), count(*) FILTER (WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL) FROM title_ratings
UNION ALL SELECT 'title_crew', (SELECT count(*) FROM title_crew),
                 (SELECT count(*) FROM (SELECT unnest(string_split(directors, ',')) FROM title_crew WHERE directors IS NOT NULL))
UNION ALL SELECT 'name_basics', count(*), count(*) FILTER (WHERE primaryName IS NOT NULL) FROM name_basics
UNION ALL SELECT 'title_episode', count(*), count(*) FROM title_episode
UNION ALL SELECT 'title_akas', count(*), count(*) FROM title_akas
