-- Per account: review activity and stored list rows.
WITH r AS (SELECT review_user_id AS user_id, COUNT(*) AS n,
                  COUNT(*) FILTER (WHERE review_overall >= 1) AS v, MAX(review_time) AS last_t
           FROM beer_reviews GROUP BY 1),
  l AS (SELECT recommendation_user_id AS user_id, COUNT(*) AS k FROM recommendations GROUP BY 1)
SELECT a.user_id, a.is_active, COALESCE(r.n, 0) AS review_count, COALESCE(r.v, 0) AS valid_review_count,
       r.last_t AS last_review_time, COALESCE(l.k, 0) AS recommendation_rows
FROM accounts a LEFT JOIN r USING (user_id) LEFT JOIN l USING (user_id)
