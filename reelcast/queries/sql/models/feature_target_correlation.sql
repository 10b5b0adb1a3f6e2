WITH after_release AS (
    UNPIVOT (
        SELECT
            ln(1 + revenue) AS log_revenue,
            COLUMNS(['vote_average', 'vote_count', 'popularity', 'num_translations', 'num_videos'])::DOUBLE
        FROM ${usable_films}
    ) ON COLUMNS(* EXCLUDE (log_revenue)) INTO NAME feature VALUE amount
)
SELECT
    feature,
    is_excluded,
    count(*) AS film_count,
    CASE WHEN min(amount) < max(amount) AND min(log_revenue) < max(log_revenue)
         THEN corr(amount, log_revenue) END AS correlation
FROM (
    SELECT *, false AS is_excluded FROM ${feature_values}
    UNION ALL BY NAME SELECT *, true AS is_excluded FROM after_release
)
GROUP BY feature, is_excluded
