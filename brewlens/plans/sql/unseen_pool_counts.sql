-- Per account: refill pool size, pool beers seen, and unseen.
WITH v AS (SELECT DISTINCT review_user_id AS u, review_beer_id AS b FROM beer_reviews WHERE review_overall >= 1),
  p AS (SELECT COUNT(DISTINCT b) AS pool_size FROM v),
  s AS (SELECT u AS user_id, COUNT(*) AS seen FROM v GROUP BY u)
SELECT a.user_id, (SELECT pool_size FROM p) AS pool_size, COALESCE(s.seen, 0) AS seen_in_pool,
       (SELECT pool_size FROM p) - COALESCE(s.seen, 0) AS unseen
FROM accounts a LEFT JOIN s USING (user_id)
