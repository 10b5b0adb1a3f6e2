WITH states AS (
    SELECT 'before' AS state, * FROM films
    UNION ALL BY NAME SELECT 'after' AS state, * FROM ${updated_films}
), usable AS (
    SELECT *, try_cast(regexp_extract(release_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS released
    FROM states
    WHERE budget > 0 AND revenue > 0 AND released IS NOT NULL
), records AS (
    SELECT
        state, id,
        count(*) FILTER (director_name <> '') OVER by_director AS directed,
        coalesce(sum(revenue) FILTER (director_name <> '') OVER by_director, 0) AS directed_revenue,
        count(*) FILTER (actor_1_name <> '') OVER by_lead AS led,
        coalesce(sum(revenue) FILTER (actor_1_name <> '') OVER by_lead, 0) AS led_revenue
    FROM usable
    WINDOW
        by_director AS (
            PARTITION BY state, director_name ORDER BY released, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        by_lead AS (
            PARTITION BY state, actor_1_name ORDER BY released, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
)
SELECT
    id,
    CASE WHEN was.id IS NULL THEN 'added' WHEN now.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    now.directed AS director_prior_films,
    now.directed_revenue / greatest(now.directed, 1) AS director_historical_avg_revenue,
    now.led AS lead_actor_prior_films,
    now.led_revenue / greatest(now.led, 1) AS lead_actor_historical_avg_revenue
FROM (FROM records WHERE state = 'before') AS was
FULL JOIN (FROM records WHERE state = 'after') AS now USING (id)
WHERE [was.directed, was.directed_revenue, was.led, was.led_revenue]
    IS DISTINCT FROM [now.directed, now.directed_revenue, now.led, now.led_revenue]
