-- Per beer and overall score: number of reviews.
SELECT review_beer_id AS beer_id, review_overall, COUNT(*) AS review_count
FROM beer_reviews GROUP BY 1, 2
