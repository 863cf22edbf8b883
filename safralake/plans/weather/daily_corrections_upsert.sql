-- uses: daily_files_ingest
WITH winners AS (
    SELECT daily_files_ingest.*
    FROM daily_files_ingest JOIN station_day_files USING (caminho)
    WHERE codigo_wmo IS NOT NULL AND data IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codigo_wmo, data
                               ORDER BY modificado_em DESC, caminho DESC, row_no DESC) = 1
)
SELECT codigo_wmo, data, uf, precipitacao_total_mm, temperatura_media_c, umidade_media_pct, choveu,
       if(EXISTS (FROM weather_daily AS old
                  WHERE old.codigo_wmo = winners.codigo_wmo AND old.data = winners.data),
          'updated', 'inserted') AS action,
       caminho
FROM winners
UNION ALL
SELECT codigo_wmo, data, uf, precipitacao_total_mm, temperatura_media_c, umidade_media_pct, choveu,
       'kept', NULL
FROM weather_daily ANTI JOIN winners USING (codigo_wmo, data)
