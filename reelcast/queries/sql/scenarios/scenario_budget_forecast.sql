WITH line AS (
    SELECT if(min(x) = max(x), 0, regr_slope(y, x)) AS slope, avg(y) - slope * avg(x) AS intercept
    FROM (SELECT ln(1 + budget) AS x, ln(1 + revenue) AS y FROM films WHERE budget > 0 AND revenue > 0)
), forecasts AS (
    SELECT
        scenario_id,
        budget AS planned_budget,
        greatest(exp((SELECT intercept + slope * ln(1 + budget) FROM line)) - 1, 1e6) AS predicted_revenue
    FROM ${distinct_scenarios}
    WHERE budget > 0
), placed AS (
    SELECT
        *,
        100 * (SELECT count(*) FROM films WHERE revenue < predicted_revenue) / (SELECT count(*) FROM films)
            AS percentile
    FROM forecasts
)
SELECT
    scenario_id,
    predicted_revenue,
    CASE WHEN predicted_revenue >= 1e9 THEN printf('$%.2fB', predicted_revenue / 1e9)
         ELSE printf('$%.0fM', predicted_revenue / 1e6) END AS revenue_label,
    100 * (predicted_revenue - planned_budget) / planned_budget AS roi_percent,
    CASE WHEN roi_percent >= 100 THEN 'Blockbuster' WHEN roi_percent >= 0 THEN 'Profitable' ELSE 'Loss' END
        AS roi_band,
    percentile,
    100 - percentile AS top_percent
FROM placed
