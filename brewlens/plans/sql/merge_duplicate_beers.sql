-- Beers that repeat another's name and brewery, the lowest id they go to, and what names them.
WITH k AS (SELECT DISTINCT beer_id, MIN(beer_id) OVER (
             PARTITION BY lower(trim(regexp_replace(beer_name, '\s+', ' ', 'g'))),
                          lower(trim(regexp_replace(brewery_name, '\s+', ' ', 'g')))) AS kept_beer_id FROM beers),
  slots AS (SELECT UNNEST([top1_beer_id, top2_beer_id, top3_beer_id, top4_beer_id, top5_beer_id, top6_beer_id, top7_beer_id, top8_beer_id, top9_beer_id, top10_beer_id]) AS beer_id FROM recommendations)
SELECT beer_id, kept_beer_id,
       (SELECT COUNT(*) FROM beer_reviews r WHERE r.review_beer_id = k.beer_id) AS moved_reviews,
       (SELECT COUNT(*) FROM slots s WHERE s.beer_id = k.beer_id) AS moved_slots
FROM k WHERE beer_id > kept_beer_id
