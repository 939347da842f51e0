-- genre_vocabulary_check: DuckDB statement of what the query returns.
WITH i AS (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM title_basics WHERE genres IS NOT NULL)
SELECT genre, CAST(count(DISTINCT tconst) AS BIGINT) AS titles,
       genre IN ('Drama', 'Comedy', 'Documentary', 'Action', 'Romance', 'Thriller', 'Crime', 'Horror',
                 'Adventure', 'Family', 'Animation', 'Mystery', 'Biography', 'Fantasy', 'History', 'Music',
                 'Sci-Fi', 'Musical', 'War', 'Sport', 'Western', 'Reality-TV', 'Talk-Show', 'News',
                 'Game-Show', 'Film-Noir', 'Adult', 'Short') AS known
FROM i GROUP BY genre
