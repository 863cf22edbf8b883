-- uses: typed_hourly_rows
SELECT codigo_wmo, date_trunc('month', data)::DATE AS month, count(*) AS registros,
       count(precipitacao_mm) AS validos, count(*) FILTER (precipitacao_mm = 0) AS zeros,
       count(*) FILTER (precipitacao_mm > 0) AS positivos,
       max(precipitacao_mm) AS precipitacao_max_mm,
       count(*) FILTER (recebido_em::DATE >= data + 2) AS atrasados
FROM typed_hourly_rows
GROUP BY ALL
