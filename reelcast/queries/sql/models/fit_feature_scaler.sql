WITH sided AS (
    SELECT
        feature,
        CASE WHEN split = 'train' THEN amount END AS train,
        CASE WHEN split = 'test' THEN amount END AS test
    FROM ${feature_values} JOIN ${split_train_test} USING (id)
)
SELECT
    feature,
    avg(train) AS train_mean,
    if(min(train) = max(train), 1, stddev_pop(train)) AS train_scale,
    (min(test) - train_mean) / train_scale AS test_min_scaled,
    (max(test) - train_mean) / train_scale AS test_max_scaled
FROM sided
GROUP BY feature
