SELECT
    film_id AS id, fetch_id, doc,
    try_cast(regexp_extract(doc ->> '$.release_date', '^\d{4}-\d{2}-\d{2}$') AS DATE) AS released
FROM ${judged_fetches}
WHERE doc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
