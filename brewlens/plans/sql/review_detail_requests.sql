-- Each review detail request answered to the review's author only.
SELECT q.request_id, r.review_id, r.review_beer_id AS beer_id, strftime(timezone('UTC', r.review_time), '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(r.review_time) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(r.review_time) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || 'Z' AS review_time,
       b.beer_name, b.beer_style, '/media/' || COALESCE(NULLIF(b.beer_image, ''), 'images.jpg') AS beer_image,
       r.review_overall, r.review_aroma, r.review_appearance, r.review_palate, r.review_taste
FROM api_requests q JOIN beer_reviews r ON r.review_id = q.review_id AND r.review_user_id = q.user_id
JOIN beers b ON b.beer_id = r.review_beer_id
WHERE q.route = 'beer_review_detail'
