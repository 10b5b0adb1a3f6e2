WITH known AS (
    SELECT
        feature,
        avg(amount) AS film_mean, stddev_pop(amount) AS film_std,
        min(amount) AS film_min, max(amount) AS film_max
    FROM ${feature_values}
    GROUP BY feature
), planned AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (scenario_id))::DOUBLE FROM ${scenario_feature_table})
    ON COLUMNS(*) INTO NAME feature VALUE amount
)
SELECT
    known.*,
    avg(amount) AS scenario_mean,
    count(*) FILTER (amount < film_min - 1e-6 OR amount > film_max + 1e-6) AS scenarios_outside
FROM known LEFT JOIN planned USING (feature)
GROUP BY ALL
