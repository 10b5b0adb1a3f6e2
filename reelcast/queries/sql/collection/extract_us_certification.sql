WITH countries AS (
    SELECT id, json_extract(doc, '$.release_dates.results[*]') AS entries FROM ${latest_documents}
), us AS (
    SELECT *, [one FOR one IN entries IF (one ->> '$.iso_3166_1') = 'US'] AS us_entries FROM countries
), releases AS (
    SELECT *, json_extract(us_entries[1], '$.release_dates[*]') AS dates FROM us
), ratings AS (
    SELECT
        *,
        [one ->> '$.certification' FOR one IN dates IF (one ->> '$.type') IN ('2', '3')] AS in_cinemas,
        [one ->> '$.certification' FOR one IN dates IF (one ->> '$.certification') <> ''] AS stated
    FROM releases
)
SELECT
    id,
    coalesce(if(len(in_cinemas) > 0, in_cinemas[1], stated[1]), '') AS certification,
    len(entries)::INT AS num_release_countries
FROM ratings
