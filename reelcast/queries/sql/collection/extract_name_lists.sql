WITH lists AS (
    SELECT
        id,
        [entry ->> '$.name' FOR entry IN json_extract(doc, '$.genres[*]')] AS genre_names,
        [entry ->> '$.name' FOR entry IN json_extract(doc, '$.production_companies[*]')] AS company_names,
        [entry ->> '$.name' FOR entry IN json_extract(doc, '$.keywords.keywords[*]')] AS keyword_names
    FROM ${latest_documents}
)
SELECT
    id,
    coalesce(array_to_string(genre_names, ','), '') AS genres,
    len(genre_names)::INT AS num_genres,
    coalesce(array_to_string(company_names[:3], ','), '') AS production_companies,
    len(company_names)::INT AS num_production_companies,
    coalesce(array_to_string(keyword_names[:10], ','), '') AS keywords,
    len(keyword_names)::INT AS num_keywords
FROM lists
