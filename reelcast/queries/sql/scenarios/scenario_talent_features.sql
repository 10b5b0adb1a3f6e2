WITH teams AS (
    SELECT
        scenario_id,
        if(len(actors) > 0, 5, 0) AS num_cast,
        CASE WHEN director NOT IN ('', '(Select)', '(Unknown Director)') THEN director END AS chosen,
        [one FOR one IN actors IF one NOT IN ('', '(Select)', '(Unknown)')] AS billed
    FROM ${distinct_scenarios}
), profiles AS ${person_profiles}
SELECT
    scenario_id,
    num_cast,
    if(chosen IS NULL, 1, coalesce(d.avg_popularity, 2)) AS director_popularity,
    if(billed[1] IS NULL, 0, coalesce(a1.avg_popularity, 2)) AS actor_1_popularity,
    if(billed[2] IS NULL, 0, coalesce(a2.avg_popularity, 2)) AS actor_2_popularity,
    if(billed[3] IS NULL, 0, coalesce(a3.avg_popularity, 2)) AS actor_3_popularity,
    (actor_1_popularity + actor_2_popularity + actor_3_popularity) / 3 AS avg_actor_popularity,
    greatest(actor_1_popularity, actor_2_popularity, actor_3_popularity) AS max_actor_popularity,
    director_popularity + actor_1_popularity + actor_2_popularity + actor_3_popularity AS total_star_power,
    if(director_popularity > 20, 1, 0) AS has_popular_director,
    if(actor_1_popularity > 20, 1, 0) AS has_popular_lead,
    ln(1 + greatest(d.avg_revenue, 0)) AS director_historical_avg_log_revenue,
    coalesce(d.credits, 0) AS director_prior_films,
    if(d.credits IS NULL, 1, 0) AS is_director_debut,
    ln(1 + greatest(a1.avg_revenue, 0)) AS lead_actor_historical_avg_log_revenue,
    coalesce(a1.lead_credits, 0) AS lead_actor_prior_films
FROM teams
LEFT JOIN profiles AS d ON d.role = 'director' AND d.name = chosen
LEFT JOIN profiles AS a1 ON a1.role = 'actor' AND a1.name = billed[1]
LEFT JOIN profiles AS a2 ON a2.role = 'actor' AND a2.name = billed[2]
LEFT JOIN profiles AS a3 ON a3.role = 'actor' AND a3.name = billed[3]
