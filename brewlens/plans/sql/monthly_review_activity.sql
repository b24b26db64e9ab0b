-- Per UTC month: reviews, reviewers, beers and exact mean.
SELECT strftime(timezone('UTC', review_time), '%Y-%m') AS month, COUNT(*) AS reviews,
       COUNT(DISTINCT review_user_id) AS reviewers, COUNT(DISTINCT review_beer_id) AS beers,
       CAST(SUM(review_overall) * 10 AS DOUBLE) / (COUNT(*) * 10) AS mean_overall
FROM beer_reviews GROUP BY 1
