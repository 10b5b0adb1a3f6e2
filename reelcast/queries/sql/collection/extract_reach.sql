SELECT
    id,
    doc ->> '$.external_ids.imdb_id' AS imdb_id,
    if((doc ->> '$.external_ids.imdb_id') <> '', 1, 0) AS has_imdb,
    if((doc ->> '$.external_ids.facebook_id') <> '', 1, 0) AS has_facebook,
    if((doc ->> '$.external_ids.instagram_id') <> '', 1, 0) AS has_instagram,
    if((doc ->> '$.external_ids.twitter_id') <> '', 1, 0) AS has_twitter,
    has_facebook + has_instagram + has_twitter AS social_media_presence,
    coalesce(json_array_length(doc, '$.translations.translations'), 0)::INT AS num_translations,
    coalesce(json_array_length(doc, '$.production_countries'), 0)::INT AS num_production_countries,
    if(list_contains(doc ->> '$.production_countries[*].iso_3166_1', 'US'), 1, 0) AS is_us_production,
    coalesce(json_array_length(doc, '$.spoken_languages'), 0)::INT AS num_spoken_languages,
    if(list_contains(doc ->> '$.spoken_languages[*].iso_639_1', 'en'), 1, 0) AS is_english
FROM ${latest_documents}
