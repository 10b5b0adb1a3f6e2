WITH plans AS (
    SELECT
        scenario_id, budget, runtime, is_franchise, release_date, certification,
        coalesce(num_trailers, 2) AS num_trailers,
        coalesce(marketing_lead_days, 90) AS days_trailer_before_release,
        coalesce(social_media, 1) AS social_media_presence,
        coalesce(international_reach, 20) AS num_translations,
        coalesce(release_countries, 15) AS num_release_countries,
        coalesce(composer_popularity, 3) AS composer_popularity
    FROM ${distinct_scenarios}
)
SELECT
    * EXCLUDE (release_date, certification),
    ln(1 + greatest(budget, 0)) AS log_budget,
    if(budget < 15000000, 1, 0) AS is_low_budget,
    if(budget >= 15000000 AND budget < 100000000, 1, 0) AS is_mid_budget,
    if(budget >= 100000000, 1, 0) AS is_blockbuster_budget,
    year(release_date)::INT AS release_year,
    month(release_date)::INT AS release_month,
    (isodow(release_date) - 1)::INT AS release_dayofweek,
    quarter(release_date)::INT AS release_quarter,
    if(isodow(release_date) >= 5, 1, 0) AS is_weekend_release,
    if(month(release_date) BETWEEN 5 AND 8, 1, 0) AS is_summer_release,
    if(month(release_date) >= 11, 1, 0) AS is_holiday_release,
    (release_date - DATE '2000-01-01')::INT AS days_since_2000,
    if(certification = 'G', 1, 0) AS cert_g,
    if(certification = 'PG', 1, 0) AS cert_pg,
    if(certification = 'PG-13', 1, 0) AS cert_pg13,
    if(certification = 'R', 1, 0) AS cert_r,
    if(certification IN ('G', 'PG'), 1, 0) AS is_family_friendly_cert,
    if(certification = 'R', 1, 0) AS is_r_rated,
    num_trailers + 1 AS num_videos,
    if(num_trailers > 0, 1, 0) AS has_trailer,
    if(num_trailers > 1, 1, 0) AS has_multiple_trailers,
    if(days_trailer_before_release > 180, 1, 0) AS early_marketing,
    if(days_trailer_before_release < 30, 1, 0) AS late_marketing,
    if(social_media_presence >= 2, 1, 0) AS has_strong_social,
    ln(1 + greatest(num_translations, 0)) AS log_translations,
    if(num_translations > 30, 1, 0) AS high_international_reach,
    if(num_release_countries > 20, 1, 0) AS wide_release,
    if(composer_popularity > 10, 1, 0) AS has_popular_composer
FROM plans
