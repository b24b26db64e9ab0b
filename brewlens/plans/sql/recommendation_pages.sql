-- Each request for the caller's stored lists, by rec_id, in pages of ten.
WITH rows AS (SELECT x.*, a.username, ROW_NUMBER() OVER (PARTITION BY x.recommendation_user_id ORDER BY x.rec_id) AS pos
              FROM recommendations x JOIN accounts a ON a.user_id = x.recommendation_user_id),
  tot AS (SELECT recommendation_user_id, COUNT(*) AS total_count FROM rows GROUP BY 1),
  req AS (SELECT request_id, user_id, COALESCE(params.page, 1) AS page FROM api_requests
          WHERE route = 'beer_recs' AND user_id IS NOT NULL)
SELECT req.request_id, CAST((rows.pos - 1) % 10 + 1 AS INTEGER) AS position, tot.total_count, rows.rec_id,
       rows.username, rows.top1_beer_id, rows.top2_beer_id, rows.top3_beer_id, rows.top4_beer_id, rows.top5_beer_id, rows.top6_beer_id, rows.top7_beer_id, rows.top8_beer_id, rows.top9_beer_id, rows.top10_beer_id
FROM req JOIN rows ON rows.recommendation_user_id = req.user_id AND (rows.pos - 1) // 10 + 1 = req.page
JOIN tot ON tot.recommendation_user_id = req.user_id
