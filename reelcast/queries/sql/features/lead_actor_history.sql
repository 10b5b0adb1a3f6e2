WITH earlier AS (
    SELECT film.id, count(other.id) AS prior_films, coalesce(avg(other.revenue), 0) AS mean_revenue
    FROM ${usable_films} AS film
    LEFT JOIN ${usable_films} AS other
        ON other.actor_1_name = nullif(film.actor_1_name, '')
        AND (other.release_date, other.id) < (film.release_date, film.id)
    GROUP BY film.id
)
SELECT
    id,
    mean_revenue AS lead_actor_historical_avg_revenue,
    ln(1 + mean_revenue) AS lead_actor_historical_avg_log_revenue,
    prior_films AS lead_actor_prior_films
FROM earlier
