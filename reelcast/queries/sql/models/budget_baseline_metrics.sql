WITH points AS (
    SELECT split, ln(1 + budget) AS x, ln(1 + revenue) AS y FROM films JOIN ${split_train_test} USING (id)
), line AS (
    SELECT
        count(*) AS n_train,
        if(min(x) = max(x), 0, regr_slope(y, x)) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM points
    WHERE split = 'train'
), tested AS (
    SELECT *, intercept + slope * x AS fitted FROM line LEFT JOIN points ON split = 'test'
)
SELECT
    n_train,
    count(y) AS n_test,
    slope,
    intercept,
    sqrt(avg((y - fitted) ^ 2)) AS rmse,
    avg(abs(y - fitted)) AS mae,
    1 - rmse ^ 2 / nullif(var_pop(y), 0) AS r2,
    sqrt(avg((exp(y) - exp(fitted)) ^ 2)) AS rmse_dollars,
    avg(abs(exp(y) - exp(fitted))) AS mae_dollars,
    min(least(y, fitted)) AS min_value,
    max(greatest(y, fitted)) AS max_value
FROM tested
GROUP BY n_train, slope, intercept
