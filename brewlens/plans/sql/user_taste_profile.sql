-- Per reviewer: counts, exact means of all five scores, first and last review.
SELECT review_user_id AS user_id, COUNT(*) AS review_count, COUNT(DISTINCT review_beer_id) AS distinct_beers,
       CAST(SUM(review_overall) * 10 AS DOUBLE) / (COUNT(*) * 10) AS mean_overall,
       CAST(SUM(review_aroma) AS DOUBLE) / COUNT(*) AS mean_aroma,
       CAST(SUM(review_appearance) AS DOUBLE) / COUNT(*) AS mean_appearance,
       CAST(SUM(review_palate) AS DOUBLE) / COUNT(*) AS mean_palate,
       CAST(SUM(review_taste) AS DOUBLE) / COUNT(*) AS mean_taste,
       MIN(review_time) AS first_review_time, MAX(review_time) AS last_review_time
FROM beer_reviews GROUP BY 1
