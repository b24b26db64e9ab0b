-- Size and sparsity of the valid rating matrix.
WITH v AS (SELECT review_user_id AS u, review_beer_id AS b FROM beer_reviews WHERE review_overall >= 1)
SELECT COUNT(*) AS ratings, COUNT(DISTINCT u) AS users, COUNT(DISTINCT b) AS beers,
       (SELECT COUNT(*) FROM (SELECT DISTINCT u, b FROM v)) AS pairs,
       CASE WHEN COUNT(*) > 0 THEN CAST((SELECT COUNT(*) FROM (SELECT DISTINCT u, b FROM v)) AS DOUBLE)
            / (CAST(COUNT(DISTINCT u) AS DOUBLE) * COUNT(DISTINCT b)) END AS density,
       (SELECT MAX(c) FROM (SELECT COUNT(*) AS c FROM v GROUP BY u)) AS max_user_ratings,
       (SELECT MAX(c) FROM (SELECT COUNT(*) AS c FROM v GROUP BY b)) AS max_beer_ratings
FROM v
