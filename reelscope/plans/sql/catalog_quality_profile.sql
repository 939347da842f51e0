-- catalog_quality_profile: DuckDB statement of what the query returns.
SELECT 'title_basics' AS "table", 'tconst' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "tconst" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("tconst" IS NOT NULL AND regexp_full_match("tconst", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "tconst" IS NOT NULL AND regexp_matches("tconst", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_basics
UNION ALL
SELECT 'title_basics' AS "table", 'titleType' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "titleType" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("titleType" IS NOT NULL AND regexp_full_match("titleType", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "titleType" IS NOT NULL AND regexp_matches("titleType", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_basics
UNION ALL
SELECT 'title_basics' AS "table", 'primaryTitle' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "primaryTitle" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("primaryTitle" IS NOT NULL AND regexp_full_match("primaryTitle", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "primaryTitle" IS NOT NULL AND regexp_matches("primaryTitle", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_basics
UNION ALL
SELECT 'title_basics' AS "table", 'originalTitle' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "originalTitle" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("originalTitle" IS NOT NULL AND regexp_full_match("originalTitle", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "originalTitle" IS NOT NULL AND regexp_matches("originalTitle", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_basics
UNION ALL
SELECT 'title_basics' AS "table", 'isAdult' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "isAdult" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("isAdult" IS NOT NULL AND regexp_full_match("isAdult", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "isAdult" IS NOT NULL AND regexp_matches("isAdult", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_basics
UNION ALL
SELECT 'title_basics' AS "table", 'startYear' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "startYear" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("startYear" IS NOT NULL AND regexp_full_match("startYear", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "startYear" IS NOT NULL AND regexp_matches("startYear", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE ("startYear" IS NOT NULL AND NOT ("startYear" IS NOT NULL AND regexp_full_match("startYear", '\s*')) AND (NOT regexp_full_match(trim("startYear"), '[+-]?[0-9]+') OR TRY_CAST(trim("startYear") AS INTEGER) IS NULL))) AS BIGINT) AS unparsable
FROM title_basics
UNION ALL
SELECT 'title_basics' AS "table", 'endYear' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "endYear" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("endYear" IS NOT NULL AND regexp_full_match("endYear", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "endYear" IS NOT NULL AND regexp_matches("endYear", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE ("endYear" IS NOT NULL AND NOT ("endYear" IS NOT NULL AND regexp_full_match("endYear", '\s*')) AND (NOT regexp_full_match(trim("endYear"), '[+-]?[0-9]+') OR TRY_CAST(trim("endYear") AS INTEGER) IS NULL))) AS BIGINT) AS unparsable
FROM title_basics
UNION ALL
SELECT 'title_basics' AS "table", 'runtimeMinutes' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "runtimeMinutes" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("runtimeMinutes" IS NOT NULL AND regexp_full_match("runtimeMinutes", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "runtimeMinutes" IS NOT NULL AND regexp_matches("runtimeMinutes", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE ("runtimeMinutes" IS NOT NULL AND NOT ("runtimeMinutes" IS NOT NULL AND regexp_full_match("runtimeMinutes", '\s*')) AND (NOT regexp_full_match(trim("runtimeMinutes"), '[+-]?[0-9]+') OR TRY_CAST(trim("runtimeMinutes") AS INTEGER) IS NULL))) AS BIGINT) AS unparsable
FROM title_basics
UNION ALL
SELECT 'title_basics' AS "table", 'genres' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "genres" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("genres" IS NOT NULL AND regexp_full_match("genres", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "genres" IS NOT NULL AND regexp_matches("genres", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_basics
UNION ALL
SELECT 'title_ratings' AS "table", 'tconst' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "tconst" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("tconst" IS NOT NULL AND regexp_full_match("tconst", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "tconst" IS NOT NULL AND regexp_matches("tconst", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_ratings
UNION ALL
SELECT 'title_ratings' AS "table", 'averageRating' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "averageRating" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("averageRating" IS NOT NULL AND regexp_full_match("averageRating", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "averageRating" IS NOT NULL AND regexp_matches("averageRating", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE ("averageRating" IS NOT NULL AND NOT ("averageRating" IS NOT NULL AND regexp_full_match("averageRating", '\s*')) AND NOT regexp_full_match(trim("averageRating"), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'))) AS BIGINT) AS unparsable
FROM title_ratings
UNION ALL
SELECT 'title_ratings' AS "table", 'numVotes' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "numVotes" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("numVotes" IS NOT NULL AND regexp_full_match("numVotes", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "numVotes" IS NOT NULL AND regexp_matches("numVotes", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE ("numVotes" IS NOT NULL AND NOT ("numVotes" IS NOT NULL AND regexp_full_match("numVotes", '\s*')) AND (NOT regexp_full_match(trim("numVotes"), '[+-]?[0-9]+') OR TRY_CAST(trim("numVotes") AS INTEGER) IS NULL))) AS BIGINT) AS unparsable
FROM title_ratings
UNION ALL
SELECT 'title_crew' AS "table", 'tconst' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "tconst" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("tconst" IS NOT NULL AND regexp_full_match("tconst", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "tconst" IS NOT NULL AND regexp_matches("tconst", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_crew
UNION ALL
SELECT 'title_crew' AS "table", 'directors' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "directors" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("directors" IS NOT NULL AND regexp_full_match("directors", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "directors" IS NOT NULL AND regexp_matches("directors", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_crew
UNION ALL
SELECT 'title_crew' AS "table", 'writers' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "writers" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("writers" IS NOT NULL AND regexp_full_match("writers", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "writers" IS NOT NULL AND regexp_matches("writers", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_crew
UNION ALL
SELECT 'name_basics' AS "table", 'nconst' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "nconst" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("nconst" IS NOT NULL AND regexp_full_match("nconst", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "nconst" IS NOT NULL AND regexp_matches("nconst", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM name_basics
UNION ALL
SELECT 'name_basics' AS "table", 'primaryName' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "primaryName" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("primaryName" IS NOT NULL AND regexp_full_match("primaryName", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "primaryName" IS NOT NULL AND regexp_matches("primaryName", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM name_basics
UNION ALL
SELECT 'name_basics' AS "table", 'birthYear' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "birthYear" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("birthYear" IS NOT NULL AND regexp_full_match("birthYear", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "birthYear" IS NOT NULL AND regexp_matches("birthYear", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE ("birthYear" IS NOT NULL AND NOT ("birthYear" IS NOT NULL AND regexp_full_match("birthYear", '\s*')) AND (NOT regexp_full_match(trim("birthYear"), '[+-]?[0-9]+') OR TRY_CAST(trim("birthYear") AS INTEGER) IS NULL))) AS BIGINT) AS unparsable
FROM name_basics
UNION ALL
SELECT 'name_basics' AS "table", 'deathYear' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "deathYear" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("deathYear" IS NOT NULL AND regexp_full_match("deathYear", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "deathYear" IS NOT NULL AND regexp_matches("deathYear", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE ("deathYear" IS NOT NULL AND NOT ("deathYear" IS NOT NULL AND regexp_full_match("deathYear", '\s*')) AND (NOT regexp_full_match(trim("deathYear"), '[+-]?[0-9]+') OR TRY_CAST(trim("deathYear") AS INTEGER) IS NULL))) AS BIGINT) AS unparsable
FROM name_basics
UNION ALL
SELECT 'name_basics' AS "table", 'primaryProfession' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "primaryProfession" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("primaryProfession" IS NOT NULL AND regexp_full_match("primaryProfession", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "primaryProfession" IS NOT NULL AND regexp_matches("primaryProfession", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM name_basics
UNION ALL
SELECT 'name_basics' AS "table", 'knownForTitles' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "knownForTitles" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("knownForTitles" IS NOT NULL AND regexp_full_match("knownForTitles", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "knownForTitles" IS NOT NULL AND regexp_matches("knownForTitles", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM name_basics
UNION ALL
SELECT 'title_episode' AS "table", 'tconst' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "tconst" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("tconst" IS NOT NULL AND regexp_full_match("tconst", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "tconst" IS NOT NULL AND regexp_matches("tconst", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_episode
UNION ALL
SELECT 'title_episode' AS "table", 'parentTconst' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "parentTconst" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("parentTconst" IS NOT NULL AND regexp_full_match("parentTconst", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "parentTconst" IS NOT NULL AND regexp_matches("parentTconst", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_episode
UNION ALL
SELECT 'title_episode' AS "table", 'seasonNumber' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "seasonNumber" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("seasonNumber" IS NOT NULL AND regexp_full_match("seasonNumber", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "seasonNumber" IS NOT NULL AND regexp_matches("seasonNumber", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE ("seasonNumber" IS NOT NULL AND NOT ("seasonNumber" IS NOT NULL AND regexp_full_match("seasonNumber", '\s*')) AND (NOT regexp_full_match(trim("seasonNumber"), '[+-]?[0-9]+') OR TRY_CAST(trim("seasonNumber") AS INTEGER) IS NULL))) AS BIGINT) AS unparsable
FROM title_episode
UNION ALL
SELECT 'title_episode' AS "table", 'episodeNumber' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "episodeNumber" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("episodeNumber" IS NOT NULL AND regexp_full_match("episodeNumber", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "episodeNumber" IS NOT NULL AND regexp_matches("episodeNumber", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE ("episodeNumber" IS NOT NULL AND NOT ("episodeNumber" IS NOT NULL AND regexp_full_match("episodeNumber", '\s*')) AND (NOT regexp_full_match(trim("episodeNumber"), '[+-]?[0-9]+') OR TRY_CAST(trim("episodeNumber") AS INTEGER) IS NULL))) AS BIGINT) AS unparsable
FROM title_episode
UNION ALL
SELECT 'title_akas' AS "table", 'titleId' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "titleId" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("titleId" IS NOT NULL AND regexp_full_match("titleId", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "titleId" IS NOT NULL AND regexp_matches("titleId", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_akas
UNION ALL
SELECT 'title_akas' AS "table", 'ordering' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "ordering" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("ordering" IS NOT NULL AND regexp_full_match("ordering", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "ordering" IS NOT NULL AND regexp_matches("ordering", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE ("ordering" IS NOT NULL AND NOT ("ordering" IS NOT NULL AND regexp_full_match("ordering", '\s*')) AND (NOT regexp_full_match(trim("ordering"), '[+-]?[0-9]+') OR TRY_CAST(trim("ordering") AS INTEGER) IS NULL))) AS BIGINT) AS unparsable
FROM title_akas
UNION ALL
SELECT 'title_akas' AS "table", 'title' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "title" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("title" IS NOT NULL AND regexp_full_match("title", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "title" IS NOT NULL AND regexp_matches("title", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_akas
UNION ALL
SELECT 'title_akas' AS "table", 'region' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "region" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("region" IS NOT NULL AND regexp_full_match("region", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "region" IS NOT NULL AND regexp_matches("region", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_akas
UNION ALL
SELECT 'title_akas' AS "table", 'language' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "language" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("language" IS NOT NULL AND regexp_full_match("language", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "language" IS NOT NULL AND regexp_matches("language", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_akas
UNION ALL
SELECT 'title_akas' AS "table", 'types' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "types" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("types" IS NOT NULL AND regexp_full_match("types", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "types" IS NOT NULL AND regexp_matches("types", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_akas
UNION ALL
SELECT 'title_akas' AS "table", 'attributes' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "attributes" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("attributes" IS NOT NULL AND regexp_full_match("attributes", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "attributes" IS NOT NULL AND regexp_matches("attributes", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_akas
UNION ALL
SELECT 'title_akas' AS "table", 'isOriginalTitle' AS "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE "isOriginalTitle" IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ("isOriginalTitle" IS NOT NULL AND regexp_full_match("isOriginalTitle", '\s*'))) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE "isOriginalTitle" IS NOT NULL AND regexp_matches("isOriginalTitle", '^\s|\s$')) AS BIGINT) AS padded,
       CAST(count(*) FILTER (WHERE FALSE) AS BIGINT) AS unparsable
FROM title_akas
