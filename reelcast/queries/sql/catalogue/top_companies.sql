WITH named AS (
    SELECT regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS company
    FROM (SELECT unnest(string_split(production_companies, ',')) AS piece FROM films)
)
SELECT company, row_number() OVER (ORDER BY count(*) DESC, company)::INT AS rank, count(*) AS mentions
FROM named
WHERE company <> ''
GROUP BY company
QUALIFY rank <= 100
