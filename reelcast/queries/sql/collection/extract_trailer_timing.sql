WITH videos AS (
    SELECT id, video ->> '$.type' AS kind, try_cast(video ->> '$.published_at' AS TIMESTAMP)::DATE AS shown
    FROM (SELECT id, unnest(json_extract(doc, '$.videos.results[*]')) AS video FROM ${latest_documents})
)
SELECT
    id,
    count(videos.id)::INT AS num_videos,
    (count(*) FILTER (kind = 'Trailer'))::INT AS num_trailers,
    (count(*) FILTER (kind = 'Teaser'))::INT AS num_teasers,
    (released - min(shown) FILTER (kind IN ('Trailer', 'Teaser')))::INT AS days_trailer_before_release
FROM ${latest_documents} LEFT JOIN videos USING (id)
GROUP BY id, released
