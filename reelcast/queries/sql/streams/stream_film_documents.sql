SELECT flat.*, fetch_id
FROM ${flatten_film_documents} AS flat JOIN ${latest_documents} USING (id)
WHERE budget > 0 AND revenue > 0
