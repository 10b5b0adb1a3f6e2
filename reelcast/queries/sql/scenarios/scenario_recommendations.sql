SELECT
    scenario_id,
    list_filter([
        CASE WHEN is_franchise = 0 THEN 'make_franchise' END,
        CASE WHEN certification = 'R' AND list_contains(genres, 'Horror') IS NOT TRUE
             THEN 'consider_pg13' END,
        CASE WHEN month(release_date) IN (1, 2, 9) THEN 'move_release' END,
        CASE WHEN regexp_matches(backers, 'Disney|Marvel|Warner|Universal|Paramount') IS NOT TRUE
             THEN 'partner_major_studio' END,
        CASE WHEN director = '(Unknown Director)' THEN 'attach_director' END,
        CASE WHEN actors[1] = '(Unknown)' THEN 'cast_star' END,
        CASE WHEN budget < 30000000 AND list_contains(genres, 'Action') THEN 'increase_budget' END
    ], lambda code: code IS NOT NULL) AS recommendations
FROM (SELECT *, array_to_string(studios, '|') AS backers FROM ${distinct_scenarios})
