WITH measured AS (
    SELECT
        film_id AS id, fetched_at, fetch_id,
        coalesce((doc ->> '$.revenue')::BIGINT, 0) AS revenue,
        coalesce((doc ->> '$.vote_count')::BIGINT, 0) AS votes,
        coalesce(json_array_length(doc, '$.videos.results'), 0)::INT AS videos,
        coalesce(json_array_length(doc, '$.translations.translations'), 0)::INT AS translations
    FROM ${judged_fetches}
    WHERE doc IS NOT NULL
), ordered AS (
    SELECT *, row_number() OVER in_order AS place, lag(revenue) OVER in_order AS revenue_before
    FROM measured
    WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at, fetch_id)
)
SELECT
    id,
    count(*) AS documents,
    count(*) FILTER (revenue <> revenue_before) AS revenue_changes,
    arg_max(revenue, place) - arg_min(revenue, place) AS revenue_growth,
    arg_max(votes, place) - arg_min(votes, place) AS vote_growth,
    arg_max(videos, place) - arg_min(videos, place) AS video_growth,
    arg_max(translations, place) - arg_min(translations, place) AS translation_growth
FROM ordered
GROUP BY id
HAVING count(*) >= 2
