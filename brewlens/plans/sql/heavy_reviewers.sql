-- The hundred users with most reviews.
WITH c AS (SELECT review_user_id AS user_id, COUNT(*) AS review_count FROM beer_reviews GROUP BY 1),
  r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY review_count DESC, user_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, r.user_id, a.username, review_count
FROM r LEFT JOIN accounts a USING (user_id) WHERE rank <= 100
