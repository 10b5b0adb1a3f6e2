WITH billing AS (
    SELECT
        id, release_date, revenue,
        unnest([1, 2, 3]) AS slot, unnest([actor_1_name, actor_2_name, actor_3_name]) AS name
    FROM ${usable_films}
)
SELECT
    billing.id, slot, billing.name,
    count(other.id) AS prior_films, coalesce(avg(other.revenue), 0) AS prior_avg_revenue
FROM billing
LEFT JOIN (SELECT DISTINCT id, release_date, revenue, name FROM billing) AS other
    ON other.name = billing.name AND other.release_date < billing.release_date
WHERE billing.name <> ''
GROUP BY ALL
