SELECT *
FROM (
    SELECT * REPLACE (try_cast(regexp_extract(release_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS release_date)
    FROM films
)
WHERE release_date IS NOT NULL
