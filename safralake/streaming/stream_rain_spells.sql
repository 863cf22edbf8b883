-- uses: typed_hourly_rows
WITH rainy AS (
    SELECT codigo_wmo, data + to_hours(hora) AS moment, max(precipitacao_mm) AS mm
    FROM typed_hourly_rows WHERE hora IS NOT NULL AND precipitacao_mm > 0 GROUP BY ALL
), runs AS (
    SELECT *, moment - to_hours(row_number() OVER (PARTITION BY codigo_wmo ORDER BY moment)) AS run
    FROM rainy
)
SELECT codigo_wmo, min(moment) AS first_hour, max(moment) AS last_hour, count(*) AS hours,
       sum(mm) AS total_mm, max(mm) AS peak_mm
FROM runs
GROUP BY codigo_wmo, run
