WITH days AS (
    SELECT codigo_wmo, data, true AS recorded, count(precipitacao_total_mm) > 0 AS rain,
           count(temperatura_media_c) > 0 AS temperature, count(umidade_media_pct) > 0 AS humidity
    FROM weather_daily WHERE codigo_wmo IS NOT NULL AND data IS NOT NULL
    GROUP BY codigo_wmo, data
), calendar AS (
    SELECT codigo_wmo,
           unnest(generate_series(date_trunc('month', min(data)), last_day(max(data)),
                                  INTERVAL 1 DAY))::DATE AS data
    FROM days GROUP BY codigo_wmo
), marked AS (
    SELECT *, date_trunc('month', data)::DATE AS month, rain AND temperature AND humidity AS complete
    FROM calendar LEFT JOIN days USING (codigo_wmo, data)
), gaps AS (
    SELECT *, day(data) - max(if(complete, day(data), 0))
                          OVER (PARTITION BY codigo_wmo, month ORDER BY data) AS gap
    FROM marked
)
SELECT codigo_wmo, month, count(*)::INT AS calendar_days, count(recorded) AS days_recorded,
       count(*) FILTER (rain) AS days_rain_measured,
       count(*) FILTER (temperature) AS days_temperature_measured,
       count(*) FILTER (humidity) AS days_humidity_measured,
       count(*) FILTER (complete) / count(*) * 100 AS availability_pct, max(gap) AS longest_gap_days
FROM gaps
GROUP BY codigo_wmo, month
