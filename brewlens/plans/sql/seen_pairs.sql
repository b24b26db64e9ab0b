-- Validly reviewed (user, beer) pairs.
SELECT review_user_id AS user_id, review_beer_id AS beer_id, COUNT(*) AS valid_reviews,
       MAX(review_time) AS last_review_time
FROM beer_reviews WHERE review_overall >= 1 GROUP BY 1, 2
