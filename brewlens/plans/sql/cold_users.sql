-- Accounts without a valid review.
SELECT user_id, user_id IN (SELECT review_user_id FROM beer_reviews) AS has_reviews
FROM accounts WHERE user_id NOT IN (SELECT review_user_id FROM beer_reviews WHERE review_overall >= 1)
