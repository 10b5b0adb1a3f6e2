SELECT
    id,
    if(num_trailers > 0, 1, 0) AS has_trailer,
    if(num_trailers > 1, 1, 0) AS has_multiple_trailers,
    if(num_teasers > 0, 1, 0) AS has_teaser,
    if(days_trailer_before_release > 180, 1, 0) AS early_marketing,
    if(days_trailer_before_release < 30, 1, 0) AS late_marketing,
    if(social_media_presence >= 2, 1, 0) AS has_strong_social,
    CASE WHEN num_translations >= 0 THEN ln(1 + num_translations) END AS log_translations,
    if(num_translations > 30, 1, 0) AS high_international_reach,
    if(num_release_countries > 20, 1, 0) AS wide_release
FROM films
