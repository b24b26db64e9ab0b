WITH marked AS (
    SELECT *, CASE WHEN requested_at <= lag(requested_at) OVER (PARTITION BY user_id ORDER BY requested_at)
                                        + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM api_requests WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY requested_at ROWS UNBOUNDED PRECEDING) AS visit FROM marked),
visits AS (
    SELECT user_id, visit, min(requested_at) AS visit_start, max(requested_at) AS visit_end, count(*) AS requests,
           count(*) FILTER (route = 'beer') AS searches, min(requested_at) FILTER (route = 'beer') AS first_search
    FROM numbered GROUP BY ALL),
opened AS (
    SELECT user_id, visit, beer_id, min(requested_at) AS first_at, max(requested_at) AS last_at
    FROM numbered WHERE route = 'beer_detail' AND beer_id IS NOT NULL GROUP BY ALL)
SELECT v.user_id, visit_start, visit_end, requests, searches, count(o.beer_id) AS beers_opened,
       count(*) FILTER (last_at >= first_search) AS opened_after_search,
       count(*) FILTER (EXISTS (SELECT 1 FROM beer_reviews r WHERE r.review_user_id = o.user_id AND r.review_beer_id = o.beer_id
           AND r.review_time BETWEEN first_at AND visit_end + INTERVAL 30 MINUTE)) AS opened_then_reviewed
FROM visits v LEFT JOIN opened o ON o.user_id = v.user_id AND o.visit = v.visit
GROUP BY v.user_id, v.visit, visit_start, visit_end, requests, searches
