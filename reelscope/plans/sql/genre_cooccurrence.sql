-- genre_cooccurrence: DuckDB statement of what the query returns.
WITH items AS (
    SELECT DISTINCT tconst, rid, g FROM (
        SELECT tconst, row_number() OVER () AS rid, unnest(string_split(genres, ',')) AS g
        FROM title_basics WHERE genres IS NOT NULL) WHERE g <> ''
),
per AS (SELECT g, count(*) AS n FROM items GROUP BY g),
pairs AS (SELECT a.g AS genreA, b.g AS genreB, count(*) AS titles FROM items a JOIN items b ON a.rid = b.rid AND a.g < b.g GROUP BY a.g, b.g)
SELECT genreA, genreB, CAST(titles AS BIGINT) AS titles, titles / (pa.n + pb.n - titles) AS jaccard FROM pairs JOIN per pa ON pa.g = genreA JOIN per pb ON pb.g = genreB
