WITH credited AS (
    SELECT
        id, doc,
        [one FOR one IN json_extract(doc, '$.credits.crew[*]') IF (one ->> '$.job') = 'Director'] AS directors
    FROM ${latest_documents}
)
SELECT
    id,
    directors[1] ->> '$.name' AS director_name,
    coalesce((directors[1] ->> '$.popularity')::DOUBLE, 0) AS director_popularity,
    coalesce(json_array_length(doc, '$.credits.cast'), 0)::INT AS num_cast,
    doc ->> '$.credits.cast[0].name' AS actor_1_name,
    coalesce((doc ->> '$.credits.cast[0].popularity')::DOUBLE, 0) AS actor_1_popularity,
    doc ->> '$.credits.cast[1].name' AS actor_2_name,
    coalesce((doc ->> '$.credits.cast[1].popularity')::DOUBLE, 0) AS actor_2_popularity,
    doc ->> '$.credits.cast[2].name' AS actor_3_name,
    coalesce((doc ->> '$.credits.cast[2].popularity')::DOUBLE, 0) AS actor_3_popularity
FROM credited
