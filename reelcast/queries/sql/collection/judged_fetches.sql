-- Each fetch once. doc is null unless the fetch brought a document.
SELECT
    fetch_id, film_id, fetched_at, http_status,
    CASE WHEN http_status = 200 AND json_type(parsed) = 'OBJECT' AND (parsed ->> '$.id') IS NOT NULL
         THEN parsed END AS doc
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END::JSON AS parsed FROM film_fetches)
