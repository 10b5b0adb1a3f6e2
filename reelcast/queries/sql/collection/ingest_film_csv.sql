WITH split AS (
    SELECT record_id, csv_text, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM film_csv_records
    WHERE NOT starts_with(csv_text, 'id,')
), unquoted AS (
    SELECT
        record_id,
        len(raw) = 55 AND array_to_string(raw, ',') = csv_text AS has_shape,
        [nullif(if(starts_with(one, '"'), replace(one[2:-2], '""', '"'), one), '') FOR one IN raw] AS fields
    FROM split
), judged AS (
    SELECT
        record_id,
        CASE WHEN NOT has_shape THEN 'bad_shape'
             WHEN list_bool_and(list_transform(fields, lambda field, place: CASE
                 WHEN field IS NULL THEN place NOT IN (1, 3, 4)
                 WHEN place IN (2, 6, 10, 11, 14, 16, 19, 21, 23, 25, 27, 33, 49) THEN true
                 WHEN place IN (7, 9, 17, 20, 22, 24, 47, 48, 50, 51)
                     THEN regexp_full_match(field, '[0-9eE.+-]+')
                         AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
                 WHEN NOT regexp_full_match(field, '[+-]?\d+(\.0*)?') THEN false
                 WHEN place IN (1, 3, 4, 8) THEN try_cast(field AS BIGINT) IS NOT NULL
                 ELSE try_cast(field AS INT) IS NOT NULL END)) THEN 'ok'
             ELSE 'bad_value' END AS status,
        fields
    FROM unquoted
)
SELECT
    record_id,
    status,
    kept[1]::BIGINT AS id, kept[2] AS title, kept[3]::BIGINT AS budget, kept[4]::BIGINT AS revenue,
    kept[5]::INT AS runtime, kept[6] AS release_date, kept[7]::DOUBLE AS vote_average,
    kept[8]::BIGINT AS vote_count, kept[9]::DOUBLE AS popularity, kept[10] AS original_language,
    kept[11] AS genres, kept[12]::INT AS num_genres, kept[13]::INT AS num_production_companies,
    kept[14] AS production_companies, kept[15]::INT AS is_franchise, kept[16] AS director_name,
    kept[17]::DOUBLE AS director_popularity, kept[18]::INT AS num_cast, kept[19] AS actor_1_name,
    kept[20]::DOUBLE AS actor_1_popularity, kept[21] AS actor_2_name,
    kept[22]::DOUBLE AS actor_2_popularity, kept[23] AS actor_3_name,
    kept[24]::DOUBLE AS actor_3_popularity, kept[25] AS keywords, kept[26]::INT AS num_keywords,
    kept[27] AS certification, kept[28]::INT AS num_release_countries, kept[29]::INT AS num_videos,
    kept[30]::INT AS num_trailers, kept[31]::INT AS num_teasers,
    kept[32]::INT AS days_trailer_before_release, kept[33] AS imdb_id, kept[34]::INT AS has_imdb,
    kept[35]::INT AS has_facebook, kept[36]::INT AS has_instagram, kept[37]::INT AS has_twitter,
    kept[38]::INT AS social_media_presence, kept[39]::INT AS num_translations,
    kept[40]::INT AS num_production_countries, kept[41]::INT AS is_us_production,
    kept[42]::INT AS num_spoken_languages, kept[43]::INT AS is_english, kept[44]::INT AS num_writers,
    kept[45]::INT AS num_producers, kept[46]::INT AS num_exec_producers,
    kept[47]::DOUBLE AS writer_popularity, kept[48]::DOUBLE AS producer_popularity,
    kept[49] AS composer_name, kept[50]::DOUBLE AS composer_popularity,
    kept[51]::DOUBLE AS cinematographer_popularity, kept[52]::INT AS has_tagline,
    kept[53]::INT AS tagline_length, kept[54]::INT AS has_homepage, kept[55]::INT AS overview_length
FROM (SELECT *, CASE WHEN status = 'ok' THEN fields END AS kept FROM judged)
