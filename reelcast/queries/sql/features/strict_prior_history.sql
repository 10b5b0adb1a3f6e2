SELECT
    id,
    count(*) FILTER (director_name <> '') OVER by_director AS director_prior_films,
    coalesce(avg(revenue) FILTER (director_name <> '') OVER by_director, 0) AS director_prior_avg_revenue,
    count(*) FILTER (actor_1_name <> '') OVER by_lead AS lead_prior_films,
    coalesce(avg(revenue) FILTER (actor_1_name <> '') OVER by_lead, 0) AS lead_prior_avg_revenue
FROM ${usable_films}
WINDOW
    by_director AS (
        PARTITION BY director_name ORDER BY release_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ),
    by_lead AS (
        PARTITION BY actor_1_name ORDER BY release_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
