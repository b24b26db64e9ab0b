-- Per (user, beer): latest review id and number of reviews.
SELECT review_user_id AS user_id, review_beer_id AS beer_id, MAX(review_id) AS is_reviewed,
       COUNT(*) AS review_count
FROM beer_reviews GROUP BY 1, 2
