WITH billing AS (
    SELECT
        revenue,
        unnest(['director', 'actor', 'actor', 'actor']) AS role,
        unnest([director_name, actor_1_name, actor_2_name, actor_3_name]) AS name,
        unnest([director_popularity, actor_1_popularity, actor_2_popularity, actor_3_popularity]) AS fame,
        unnest([true, true, false, false]) AS is_lead
    FROM films
)
SELECT
    role, name,
    count(*) AS credits,
    count(*) FILTER (is_lead) AS lead_credits,
    avg(fame) AS avg_popularity,
    avg(revenue) AS avg_revenue
FROM billing
WHERE name <> ''
GROUP BY role, name
