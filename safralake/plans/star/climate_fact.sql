-- uses: idw_climate_estimates, station_values, station_year_locations
WITH observed AS (
    SELECT codigo_ibge, ano, variavel, avg(valor) AS seen, count(*)::INT AS observers
    FROM (SELECT DISTINCT try_cast(codigo_ibge AS INT) AS codigo_ibge, codigo_wmo, ano
          FROM station_year_locations WHERE qualidade_geografica = 'ok')
    JOIN station_values USING (codigo_wmo, ano)
    GROUP BY ALL
), chosen AS (
    SELECT codigo_ibge, ano, variavel, coalesce(seen, valor) AS value, observers,
           if(seen IS NULL, nullif(stations, 0), NULL) AS neighbours,
           CASE WHEN observers > 0 THEN 'observado' WHEN neighbours > 0 THEN 'interpolado' END
               AS origin,
           CASE WHEN observers > 0 THEN 3 WHEN neighbours >= 3 AND nearest_km <= 100 THEN 2
                WHEN neighbours > 0 THEN 1 ELSE 0 END AS score
    FROM idw_climate_estimates LEFT JOIN observed USING (codigo_ibge, ano, variavel)
)
SELECT codigo_ibge, ano,
       max(value) FILTER (variavel = 'precipitacao') AS precipitacao_anual_mm,
       max(origin) FILTER (variavel = 'precipitacao') AS origem_precipitacao,
       max(observers) FILTER (variavel = 'precipitacao') AS numero_estacoes_observadas_precipitacao,
       max(neighbours) FILTER (variavel = 'precipitacao') AS numero_estacoes_idw_precipitacao,
       max(value) FILTER (variavel = 'temperatura') AS temperatura_media_anual_c,
       max(origin) FILTER (variavel = 'temperatura') AS origem_temperatura,
       max(value) FILTER (variavel = 'umidade') AS umidade_media_anual_pct,
       max(origin) FILTER (variavel = 'umidade') AS origem_umidade,
       min(score) AS score_qualidade_climatica,
       ['incompleta', 'baixa', 'media', 'alta'][min(score) + 1] AS qualidade_climatica_geral,
       if(count(DISTINCT [origin]) > 1, 'misto', coalesce(max(origin), 'sem_dado'))
           AS tipo_representacao_climatica
FROM chosen
GROUP BY codigo_ibge, ano
