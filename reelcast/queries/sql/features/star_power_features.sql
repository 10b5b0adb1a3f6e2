SELECT
    id,
    list_avg([actor_1_popularity, actor_2_popularity, actor_3_popularity]) AS avg_actor_popularity,
    list_max([actor_1_popularity, actor_2_popularity, actor_3_popularity]) AS max_actor_popularity,
    director_popularity + actor_1_popularity + actor_2_popularity + actor_3_popularity AS total_star_power,
    if(director_popularity > 20, 1, 0) AS has_popular_director,
    if(actor_1_popularity > 20, 1, 0) AS has_popular_lead
FROM films
