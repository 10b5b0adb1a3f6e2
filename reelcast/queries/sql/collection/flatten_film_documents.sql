SELECT
    id, title, budget, revenue, runtime, release_date, vote_average, vote_count, popularity,
    original_language, genres, num_genres, num_production_companies, production_companies, is_franchise,
    director_name, director_popularity, num_cast, actor_1_name, actor_1_popularity, actor_2_name,
    actor_2_popularity, actor_3_name, actor_3_popularity, keywords, num_keywords, certification,
    num_release_countries, num_videos, num_trailers, num_teasers, days_trailer_before_release, imdb_id,
    has_imdb, has_facebook, has_instagram, has_twitter, social_media_presence, num_translations,
    num_production_countries, is_us_production, num_spoken_languages, is_english, num_writers,
    num_producers, num_exec_producers, writer_popularity, producer_popularity, composer_name,
    composer_popularity, cinematographer_popularity, has_tagline, tagline_length, has_homepage,
    overview_length
FROM ${extract_film_basics}
JOIN ${extract_name_lists} USING (id)
JOIN ${extract_director_and_cast} USING (id)
JOIN ${extract_crew} USING (id)
JOIN ${extract_us_certification} USING (id)
JOIN ${extract_trailer_timing} USING (id)
JOIN ${extract_reach} USING (id)
