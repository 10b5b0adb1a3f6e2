SELECT
    date_trunc('month', released)::DATE AS month_start,
    count(*) AS film_count,
    count(*) FILTER (budget >= 100000000) AS blockbusters
FROM (
    SELECT *, try_cast(regexp_extract(release_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS released
    FROM ${updated_films}
)
WHERE budget > 0 AND revenue > 0 AND released IS NOT NULL
GROUP BY ALL
