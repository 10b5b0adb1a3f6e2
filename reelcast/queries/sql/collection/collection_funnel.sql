SELECT
    strategy,
    count(id) AS candidates,
    count(id) FILTER (id IN (SELECT film_id FROM film_fetches)) AS requested,
    count(budget) AS with_document,
    count(id) FILTER (budget > 0 AND revenue > 0) AS kept,
    count(id) FILTER (revenue > 0 AND revenue < budget) AS flops
FROM (VALUES (1), (2), (3), (4)) AS strategies (strategy)
LEFT JOIN ${select_candidates} USING (strategy)
LEFT JOIN ${extract_film_basics} USING (id)
GROUP BY strategy
