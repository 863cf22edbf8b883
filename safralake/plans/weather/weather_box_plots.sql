WITH readings AS (
    SELECT uf, measure, value
    FROM weather_daily UNPIVOT (value FOR measure IN
                                (precipitacao_total_mm, temperatura_media_c, umidade_media_pct))
), boxes AS (
    SELECT uf, measure, count(*) AS n, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM readings GROUP BY ALL
), placed AS (
    SELECT *, q1 - 1.5 * (q3 - q1) - value > 1e-6 AS low,
           value - q3 - 1.5 * (q3 - q1) > 1e-6 AS high
    FROM readings JOIN boxes USING (uf, measure)
)
SELECT uf, measure, n, q1, median, q3, min(value) FILTER (NOT low AND NOT high) AS whisker_low,
       max(value) FILTER (NOT low AND NOT high) AS whisker_high,
       count(*) FILTER (low) AS low_outliers, count(*) FILTER (high) AS high_outliers
FROM placed
GROUP BY ALL
