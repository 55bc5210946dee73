-- Adds step and prediction to each row of "inputs", which has 60 watts and a linear model.
WITH RECURSIVE steps AS (
    SELECT *, 0 AS step, list_transform(watts, lambda x: (x - data_min) / width) AS recent
    FROM inputs
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step,
        list_append(recent[2:], intercept + list_dot_product(weights, recent)) AS recent)
    FROM steps
    WHERE step < 60
)
SELECT *, recent[60] * width + data_min AS prediction FROM steps WHERE step > 0
