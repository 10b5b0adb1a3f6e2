WITH snapshots AS (
    SELECT id, released, earlier.fetch_id, earlier.doc, earlier.doc ->> '$.videos.results[*].type' AS kinds
    FROM ${latest_documents} JOIN ${judged_fetches} AS earlier ON film_id = id
    WHERE earlier.doc IS NOT NULL AND epoch_us(fetched_at) < epoch_us(released::TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, earlier.fetch_id DESC) = 1
)
SELECT
    id,
    released AS release_date,
    fetch_id,
    coalesce((doc ->> '$.budget')::BIGINT, 0) AS budget,
    len([kind FOR kind IN kinds IF kind = 'Trailer'])::INT AS num_trailers,
    len([kind FOR kind IN kinds IF kind = 'Teaser'])::INT AS num_teasers,
    coalesce(json_array_length(doc, '$.release_dates.results'), 0)::INT AS num_release_countries,
    coalesce(json_array_length(doc, '$.translations.translations'), 0)::INT AS num_translations
FROM snapshots
