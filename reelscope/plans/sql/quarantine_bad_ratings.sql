-- quarantine_bad_ratings: DuckDB statement of what the query returns.
WITH p AS (SELECT tconst, averageRating AS r, numVotes AS v, CASE WHEN regexp_full_match(trim(averageRating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(averageRating) AS DOUBLE) END AS rating, CASE WHEN regexp_full_match(trim(numVotes), '[+-]?[0-9]+') THEN TRY_CAST(trim(numVotes) AS INTEGER) END AS votes FROM title_ratings)
SELECT tconst, r AS averageRatingRaw, v AS numVotesRaw, rating, votes,
       CASE WHEN r IS NULL THEN 'missing_rating' WHEN v IS NULL THEN 'missing_votes'
            WHEN rating IS NULL THEN 'bad_rating' WHEN votes IS NULL OR votes < 0 THEN 'bad_votes'
            WHEN rating < 1 OR rating > 10 THEN 'rating_out_of_range' END AS reason
FROM p
