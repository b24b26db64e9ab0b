-- Every user's review history, newest first, in pages of ten.
WITH h AS (SELECT r.*, b.beer_name, b.beer_style, b.beer_image,
                ROW_NUMBER() OVER (PARTITION BY r.review_user_id ORDER BY r.review_time DESC, r.review_id DESC) AS pos
         FROM beer_reviews r JOIN beers b ON b.beer_id = r.review_beer_id)
SELECT review_user_id AS user_id, pos AS position, (pos - 1) // 10 + 1 AS page, review_id,
       review_beer_id AS beer_id, strftime(timezone('UTC', review_time), '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(review_time) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(review_time) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || 'Z' AS review_time, beer_name, beer_style,
       '/media/' || COALESCE(NULLIF(beer_image, ''), 'images.jpg') AS beer_image, review_overall
FROM h
