SELECT
    fetch_id, film_id, fetched_at, http_status,
    CASE WHEN http_status IS NULL THEN 'timeout'
         WHEN http_status <> 200 THEN 'http_error'
         ELSE 'bad_document' END AS reason
FROM ${judged_fetches}
WHERE doc IS NULL
