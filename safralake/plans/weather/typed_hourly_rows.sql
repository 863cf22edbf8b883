SELECT codigo_wmo, data,
       if(hora_utc SIMILAR TO '([01]\d|2[0-3])(00 UTC|:00)', hora_utc[:2]::INT, NULL) AS hora,
       if(rain > -9990, rain, NULL) AS precipitacao_mm,
       temperatura_c, umidade_pct, vento_ms, arquivo, recebido_em
FROM (SELECT *, trim(precipitacao_mm, E' \t') AS cell,
             if(cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', cell::DOUBLE, NULL) AS rain
      FROM weather_hourly)
WHERE codigo_wmo IS NOT NULL AND data IS NOT NULL
