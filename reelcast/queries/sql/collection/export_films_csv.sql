SELECT * REPLACE (
    nullif(title, '') AS title,
    nullif(release_date, '') AS release_date,
    nullif(original_language, '') AS original_language,
    nullif(genres, '') AS genres,
    nullif(production_companies, '') AS production_companies,
    nullif(director_name, '') AS director_name,
    nullif(actor_1_name, '') AS actor_1_name,
    nullif(actor_2_name, '') AS actor_2_name,
    nullif(actor_3_name, '') AS actor_3_name,
    nullif(keywords, '') AS keywords,
    nullif(certification, '') AS certification,
    nullif(imdb_id, '') AS imdb_id,
    nullif(composer_name, '') AS composer_name
)
FROM films
