SELECT id, count(DISTINCT fetch_id)::INT AS attempts, max(fetched_at) AS last_attempt_at
FROM film_listings LEFT JOIN film_fetches ON film_id = id
WHERE id NOT IN (SELECT id FROM films)
GROUP BY id
HAVING count(http_status) = 0 AND attempts < 3
