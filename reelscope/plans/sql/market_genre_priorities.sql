WITH ratings AS (
    SELECT tconst, CAST(trim(averageRating) AS DECIMAL(18, 9)) AS rating, CAST(trim(numVotes) AS BIGINT) AS votes
    FROM title_ratings
    WHERE regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
      AND regexp_full_match(trim(numVotes), '[+-]?[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY votes DESC, rating DESC) = 1
), films AS (
    SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre, rating
    FROM title_basics JOIN ratings USING (tconst)
    WHERE titleType = 'movie' AND votes >= 1000
), markets AS (
    SELECT DISTINCT titleId AS tconst, upper(trim(region)) AS region
    FROM title_akas WHERE isOriginalTitle = '0' AND trim(region) <> ''
), pairs AS (
    SELECT m.region, f.genre, f.rating, EXISTS (SELECT 1 FROM markets o WHERE o.tconst = f.tconst AND o.region = m.region) AS there
    FROM films f CROSS JOIN (SELECT DISTINCT region FROM markets) m
    WHERE f.genre <> ''
), means AS (
    SELECT region, genre, count(*) FILTER (there) AS movies,
           CAST(sum(rating) FILTER (there) AS DOUBLE) / count(*) FILTER (there) AS own,
           CAST(sum(rating) FILTER (NOT there) AS DOUBLE) / nullif(count(*) FILTER (NOT there), 0) AS other
    FROM pairs GROUP BY region, genre
)
SELECT region, genre, movies, CAST(round(CAST(own AS DECIMAL(20, 9)), 2) AS DOUBLE) AS avgRating,
       CAST(round(CAST(other AS DECIMAL(20, 9)), 2) AS DOUBLE) AS elsewhereRating,
       CAST(round(CAST(own - other AS DECIMAL(20, 9)), 2) AS DOUBLE) AS lift
FROM means WHERE movies > 0
