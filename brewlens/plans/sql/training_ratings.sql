-- Rating triples from valid reviews.
SELECT review_user_id AS user_id, review_beer_id AS beer_id, CAST(review_overall AS DOUBLE) AS rating
FROM beer_reviews WHERE review_overall >= 1
