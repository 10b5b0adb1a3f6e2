WITH trimmed AS (
    SELECT
        id,
        regexp_replace(coalesce(certification, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            AS certification
    FROM films
)
SELECT
    id,
    certification,
    CASE WHEN certification IN ('G', 'PG', 'PG-13', 'R', 'NC-17', 'NR') THEN certification
         WHEN certification = '' THEN 'Unknown'
         ELSE 'Other' END AS certification_clean,
    if(certification = 'G', 1, 0) AS cert_g,
    if(certification = 'PG', 1, 0) AS cert_pg,
    if(certification = 'PG-13', 1, 0) AS cert_pg13,
    if(certification = 'R', 1, 0) AS cert_r,
    if(certification IN ('G', 'PG'), 1, 0) AS is_family_friendly_cert,
    if(certification = 'R', 1, 0) AS is_r_rated
FROM trimmed
