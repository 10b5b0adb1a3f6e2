SELECT * EXCLUDE (collected_at)
FROM (FROM films UNION ALL BY NAME FROM film_updates)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC NULLS LAST, update_id DESC) = 1
