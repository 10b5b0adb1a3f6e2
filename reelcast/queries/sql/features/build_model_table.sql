SELECT coalesce(COLUMNS(* EXCLUDE (
    title, release_date, release_day, original_language, imdb_id, has_imdb,
    genres, production_companies, keywords, certification, certification_clean,
    director_name, actor_1_name, actor_2_name, actor_3_name, composer_name,
    has_facebook, has_instagram, has_twitter,
    director_historical_avg_revenue, lead_actor_historical_avg_revenue,
    vote_average, vote_count, popularity, num_videos,
    num_translations, log_translations, high_international_reach,
    revenue, roi, profit, is_profitable
)), 0)
FROM ${engineer_features}
