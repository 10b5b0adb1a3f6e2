WITH facts AS (
    SELECT
        *,
        coalesce(director, '') NOT IN ('', '(Unknown Director)') AS has_director,
        coalesce(actors[1], '') NOT IN ('', '(Unknown)') AS has_star,
        if(has_director, (SELECT count(*) FROM films WHERE director_name = director), 0) AS director_films
    FROM ${distinct_scenarios}
)
SELECT
    scenario_id,
    list_filter([
        CASE WHEN budget >= 100000000 THEN 'big_budget' END,
        CASE WHEN is_franchise <> 0 THEN 'franchise' END,
        CASE WHEN certification IN ('G', 'PG') THEN 'family_rating' END,
        CASE WHEN month(release_date) BETWEEN 5 AND 8 THEN 'summer' END,
        CASE WHEN month(release_date) >= 11 THEN 'holiday' END,
        CASE WHEN regexp_matches(array_to_string(studios, '|'), 'Disney|Marvel|Pixar|Warner|Universal')
             THEN 'major_studio' END,
        CASE WHEN director_films > 3 THEN 'proven_director' END,
        CASE WHEN has_star THEN 'star_lead' END,
        CASE WHEN list_contains(genres, 'Animation') THEN 'animation' END
    ], lambda code: code IS NOT NULL) AS positive,
    list_filter([
        CASE WHEN budget < 20000000 THEN 'low_budget' END,
        CASE WHEN certification = 'R' THEN 'r_rating' END,
        CASE WHEN month(release_date) IN (1, 2, 9) THEN 'weak_window' END,
        CASE WHEN coalesce(len(studios), 0) = 0 THEN 'no_studio' END,
        CASE WHEN NOT has_director THEN 'unknown_director' END,
        CASE WHEN NOT has_star THEN 'no_star' END
    ], lambda code: code IS NOT NULL) AS negative,
    director_films
FROM facts
