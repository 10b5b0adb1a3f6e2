SELECT
    id,
    count(*) OVER nearby AS rivals,
    count(*) FILTER (budget >= 100000000) OVER nearby AS blockbuster_rivals,
    coalesce(sum(budget) OVER nearby, 0)::BIGINT AS rival_budget
FROM ${usable_films}
WINDOW nearby AS (
    ORDER BY release_date
    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 14 DAYS FOLLOWING EXCLUDE CURRENT ROW
)
