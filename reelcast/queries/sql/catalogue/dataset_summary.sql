SELECT
    count(*) AS film_count,
    (SELECT min(release_date) FROM ${usable_films}) AS first_release,
    (SELECT max(release_date) FROM ${usable_films}) AS last_release,
    min(budget) AS min_budget,
    max(budget) AS max_budget,
    min(revenue) AS min_revenue,
    max(revenue) AS max_revenue,
    median(revenue) AS median_revenue
FROM films
WHERE budget > 0 AND revenue > 0
