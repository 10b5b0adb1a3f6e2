SELECT
    *,
    3 AS num_keywords, 15 AS movies_same_month, 3 AS blockbusters_same_month,
    1 AS num_teasers, 1 AS has_teaser, 1 AS has_tagline, 40 AS tagline_length, 150 AS overview_length,
    1 AS num_production_countries, 1 AS is_us_production, 1 AS num_spoken_languages, 1 AS is_english,
    2 AS num_writers, 3 AS num_producers, 2 AS num_exec_producers, 7 AS production_team_size,
    3::DOUBLE AS writer_popularity, 3::DOUBLE AS producer_popularity,
    3::DOUBLE AS cinematographer_popularity, 15::DOUBLE AS total_crew_popularity
FROM ${scenario_plan_features}
JOIN ${scenario_content_features} USING (scenario_id)
JOIN ${scenario_talent_features} USING (scenario_id)
