SELECT
    origin_week,
    horizon,
    count(forecast) AS skus,
    sqrt(avg((forecast - actual) ** 2)) AS rmse,
    avg(abs(forecast - actual)) AS mae,
    avg(forecast - actual) AS bias,
    sqrt(avg((naive - actual) ** 2)) AS naive_rmse
FROM (SELECT horizon, unnest(range(11, 46))::INT AS origin_week FROM horizons)
LEFT JOIN replays USING (origin_week, horizon)
GROUP BY ALL
