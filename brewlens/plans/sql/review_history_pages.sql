-- Each history request's page of the caller's reviews.
WITH h AS (SELECT r.*, b.beer_name, b.beer_style, b.beer_image,
                ROW_NUMBER() OVER (PARTITION BY r.review_user_id ORDER BY r.review_time DESC, r.review_id DESC) AS pos
         FROM beer_reviews r JOIN beers b ON b.beer_id = r.review_beer_id),
  tot AS (SELECT review_user_id, COUNT(*) AS total_count FROM h GROUP BY 1),
  req AS (SELECT request_id, user_id, COALESCE(params.page, 1) AS page FROM api_requests
          WHERE route = 'beer_review' AND user_id IS NOT NULL)
SELECT req.request_id, CAST((h.pos - 1) % 10 + 1 AS INTEGER) AS position, tot.total_count, h.review_id,
       h.review_beer_id AS beer_id, strftime(timezone('UTC', h.review_time), '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(h.review_time) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(h.review_time) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || 'Z' AS review_time, h.beer_name, h.beer_style,
       '/media/' || COALESCE(NULLIF(h.beer_image, ''), 'images.jpg') AS beer_image, h.review_overall
FROM req JOIN h ON h.review_user_id = req.user_id AND (h.pos - 1) // 10 + 1 = req.page
JOIN tot ON tot.review_user_id = req.user_id
