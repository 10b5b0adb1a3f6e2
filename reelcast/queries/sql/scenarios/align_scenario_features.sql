WITH supplied AS (
    UNPIVOT (SELECT scenario_id, COLUMNS(* EXCLUDE (scenario_id))::DOUBLE FROM ${supplied_scenario_features})
    ON COLUMNS(* EXCLUDE (scenario_id)) INTO NAME feature VALUE amount
), wanted AS (
    SELECT scenario_id, unnest((SELECT list(model_columns) FROM model_columns), recursive := true)
    FROM ${distinct_scenarios}
)
SELECT scenario_id, model_version, list(coalesce(amount, 0) ORDER BY ordinal, column_id) AS features
FROM wanted LEFT JOIN supplied USING (scenario_id, feature)
GROUP BY scenario_id, model_version
