-- Accounts whose emails collide ignoring outer spaces and case.
SELECT lower(trim(email)) AS email_key, list(user_id ORDER BY user_id) AS user_ids, COUNT(*) AS account_count,
       COUNT(*) - COUNT(DISTINCT email) AS exact_duplicates
FROM accounts GROUP BY 1 HAVING COUNT(*) >= 2
