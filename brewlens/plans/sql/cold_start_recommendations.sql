-- The best-rated list for every account without a valid review.
WITH s AS (SELECT review_beer_id AS beer_id, CAST(SUM(review_overall) * 10 AS DOUBLE) / (COUNT(*) * 10) AS m
           FROM beer_reviews WHERE review_overall >= 1 GROUP BY 1 HAVING COUNT(*) >= 1000),
  top AS (SELECT beer_id, ROW_NUMBER() OVER (ORDER BY m DESC, beer_id) AS slot FROM s),
  lst AS (SELECT list(beer_id ORDER BY slot) AS l FROM top WHERE slot <= 10),
  cold AS (SELECT user_id FROM accounts WHERE user_id NOT IN
           (SELECT review_user_id FROM beer_reviews WHERE review_overall >= 1))
SELECT user_id, CAST(unnest(range(1, len((SELECT l FROM lst)) + 1)) AS INTEGER) AS slot,
       unnest((SELECT l FROM lst)) AS beer_id
FROM cold
