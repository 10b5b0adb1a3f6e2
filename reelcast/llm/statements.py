"""The results of some queries, stated in plain DuckDB SQL with no regard for scale. Tests compare the two."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parsed LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) AS best ON true
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY characters DESC, doc_id NULLS LAST)
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
          UNION ALL
          SELECT true, NULL, CAST(item_id AS VARCHAR), text FROM benchmark)
), places AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT number, is_item, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), windows AS (
    SELECT number AS item, item_id, place AS item_place, len(ahead) AS width, array_to_string(ahead, ' ') AS phrase
    FROM places
    WHERE is_item AND (len(ahead) = 10 OR place = 1)
), occurrences AS MATERIALIZED (
    SELECT number, place, width, item, item_id, place - item_place AS shift,
           place - row_number() OVER (PARTITION BY number, item, place - item_place ORDER BY place) AS run
    FROM (SELECT number, place, width, array_to_string(ahead[1:width], ' ') AS phrase
          FROM places, (SELECT DISTINCT width FROM windows)
          WHERE NOT is_item)
    JOIN windows USING (width, phrase)
), hits AS (
    SELECT number, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS items, max(span) AS longest
    FROM (SELECT number, item_id, span, unnest(range(place, place + width)) AS hit
          FROM (SELECT *, count(*) OVER (PARTITION BY number, item, shift, run) + width - 1 AS span FROM occurrences))
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.number IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN hits ON texts.number = hits.number
WHERE NOT is_item
"""
