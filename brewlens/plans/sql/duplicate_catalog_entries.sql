-- Beers sharing name and brewery up to case and white space.
WITH k AS (SELECT beer_id, lower(trim(regexp_replace(beer_name, '\s+', ' ', 'g'))) AS name_key,
                  lower(trim(regexp_replace(brewery_name, '\s+', ' ', 'g'))) AS brewery_key FROM beers)
SELECT name_key, brewery_key, list(beer_id ORDER BY beer_id) AS beer_ids, COUNT(*) AS beer_count
FROM k GROUP BY 1, 2 HAVING COUNT(*) >= 2
