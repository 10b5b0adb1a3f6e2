WITH candidates AS (
    SELECT
        scenario_id, id, revenue,
        coalesce(list_bool_or([contains(films.genres, one) FOR one IN plan.genres]), false) AS shares_genre
    FROM ${distinct_scenarios} AS plan
    JOIN films ON 2 * films.budget BETWEEN plan.budget AND 3 * plan.budget
    WHERE plan.budget > 0
    QUALIFY shares_genre OR count(*) FILTER (shares_genre) OVER (PARTITION BY scenario_id) <= 3
), ranked AS (
    SELECT scenario_id, id, row_number() OVER (PARTITION BY scenario_id ORDER BY revenue DESC, id) AS place
    FROM candidates
    QUALIFY place <= 8
)
SELECT
    scenario_id, place::INT AS rank, id AS film_id, title, budget, revenue,
    coalesce(nullif(release_date[:4], ''), 'N/A') AS release_year,
    coalesce(nullif(director_name, ''), 'Unknown') AS director_name
FROM ranked JOIN films USING (id)
