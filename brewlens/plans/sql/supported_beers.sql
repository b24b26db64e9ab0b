-- Beers with at least 1000 valid reviews.
SELECT review_beer_id AS beer_id, COUNT(*) AS review_count, CAST(SUM(review_overall) * 10 AS DOUBLE) / (COUNT(*) * 10) AS mean_overall
FROM beer_reviews WHERE review_overall >= 1 GROUP BY 1 HAVING COUNT(*) >= 1000
