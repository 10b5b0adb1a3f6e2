SELECT *
FROM ${flatten_film_documents}
WHERE budget > 0 AND revenue > 0 AND id IN (SELECT id FROM ${select_candidates})
