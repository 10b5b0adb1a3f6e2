SELECT
    make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
    CASE WHEN http_status IS NULL THEN 'timeout'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN doc IS NULL THEN 'bad_document'
         WHEN (doc ->> '$.budget')::BIGINT > 0 AND (doc ->> '$.revenue')::BIGINT > 0 THEN 'complete'
         ELSE 'no_amounts' END AS outcome,
    count(*) AS fetches
FROM ${judged_fetches}
GROUP BY ALL
