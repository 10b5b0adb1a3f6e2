WITH earlier AS (
    SELECT film.id, count(other.id) AS prior_films, coalesce(avg(other.revenue), 0) AS mean_revenue
    FROM ${usable_films} AS film
    LEFT JOIN ${usable_films} AS other
        ON other.director_name = nullif(film.director_name, '')
        AND (other.release_date, other.id) < (film.release_date, film.id)
    GROUP BY film.id
)
SELECT
    id,
    mean_revenue AS director_historical_avg_revenue,
    ln(1 + mean_revenue) AS director_historical_avg_log_revenue,
    prior_films AS director_prior_films,
    if(prior_films = 0, 1, 0) AS is_director_debut
FROM earlier
