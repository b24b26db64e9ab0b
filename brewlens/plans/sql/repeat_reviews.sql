-- Users who reviewed one beer more than once.
SELECT review_user_id AS user_id, review_beer_id AS beer_id, COUNT(*) AS review_count,
       MIN(review_id) AS first_review_id, MAX(review_id) AS last_review_id,
       arg_max(review_overall, review_id) AS last_overall
FROM beer_reviews GROUP BY 1, 2 HAVING COUNT(*) >= 2
