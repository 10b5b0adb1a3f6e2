WITH members AS (
    SELECT
        id, place,
        member ->> '$.name' AS name,
        member ->> '$.job' AS job,
        member ->> '$.department' AS department,
        coalesce((member ->> '$.popularity')::DOUBLE, 0) AS popularity,
        job IN ('Original Music Composer', 'Music') AS composes
    FROM (
        SELECT id, unnest(crew) AS member, generate_subscripts(crew, 1) AS place
        FROM (SELECT id, json_extract(doc, '$.credits.crew[*]') AS crew FROM ${latest_documents})
    )
)
SELECT
    id,
    (count(*) FILTER (department = 'Writing'))::INT AS num_writers,
    (count(*) FILTER (job = 'Producer'))::INT AS num_producers,
    (count(*) FILTER (job = 'Executive Producer'))::INT AS num_exec_producers,
    coalesce(max(popularity) FILTER (department = 'Writing'), 0) AS writer_popularity,
    coalesce(max(popularity) FILTER (job = 'Producer'), 0) AS producer_popularity,
    first(name ORDER BY place) FILTER (composes) AS composer_name,
    coalesce(first(popularity ORDER BY place) FILTER (composes), 0) AS composer_popularity,
    coalesce(first(popularity ORDER BY place) FILTER (job = 'Director of Photography'), 0)
        AS cinematographer_popularity
FROM ${latest_documents} LEFT JOIN members USING (id)
GROUP BY id
