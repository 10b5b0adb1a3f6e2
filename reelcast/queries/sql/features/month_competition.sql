SELECT
    id,
    count(*) OVER same_month AS movies_same_month,
    count(*) FILTER (budget >= 100000000) OVER same_month AS blockbusters_same_month
FROM ${usable_films}
WINDOW same_month AS (PARTITION BY year(release_date), month(release_date))
