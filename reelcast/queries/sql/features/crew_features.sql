SELECT
    id,
    list_sum([0, writer_popularity, producer_popularity, composer_popularity, cinematographer_popularity])
        AS total_crew_popularity,
    if(composer_popularity > 10, 1, 0) AS has_popular_composer,
    num_writers + num_producers + num_exec_producers AS production_team_size
FROM films
