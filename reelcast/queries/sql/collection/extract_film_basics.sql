SELECT
    id,
    doc ->> '$.title' AS title,
    coalesce((doc ->> '$.budget')::BIGINT, 0) AS budget,
    coalesce((doc ->> '$.revenue')::BIGINT, 0) AS revenue,
    (doc ->> '$.runtime')::INT AS runtime,
    doc ->> '$.release_date' AS release_date,
    (doc ->> '$.vote_average')::DOUBLE AS vote_average,
    (doc ->> '$.vote_count')::BIGINT AS vote_count,
    (doc ->> '$.popularity')::DOUBLE AS popularity,
    doc ->> '$.original_language' AS original_language,
    if(len(json_keys(doc, '$.belongs_to_collection')) > 0, 1, 0) AS is_franchise,
    if((doc ->> '$.tagline') <> '', 1, 0) AS has_tagline,
    coalesce(length(doc ->> '$.tagline'), 0)::INT AS tagline_length,
    if((doc ->> '$.homepage') <> '', 1, 0) AS has_homepage,
    coalesce(length(doc ->> '$.overview'), 0)::INT AS overview_length
FROM ${latest_documents}
