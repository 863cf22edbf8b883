SELECT choveu, chuva_positiva, count(*) AS row_count
FROM (SELECT choveu, (precipitacao_total_mm > 0) IS TRUE AS chuva_positiva FROM weather_daily)
WHERE choveu IS NOT NULL
GROUP BY CUBE (choveu, chuva_positiva)
