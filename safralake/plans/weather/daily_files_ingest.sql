-- uses: daily_file_lines
WITH numbered AS (
    SELECT caminho, lines[1] AS header, unnest(lines[2:]) AS fields,
           unnest(range(1, len(lines))) AS row_no
    FROM daily_file_lines
), cells AS (
    SELECT caminho, row_no, unnest(header) AS name, nullif(unnest(fields), '') AS cell,
           trim(unnest(fields), E' \t') AS bare
    FROM numbered
), by_name AS (
    SELECT caminho, row_no, map_from_entries(list((name, cell))) AS texts,
           map_from_entries(list((name,
               if(bare SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', bare::DOUBLE, NULL))))
               AS numbers
    FROM cells WHERE name IS NOT NULL GROUP BY ALL
)
SELECT caminho, row_no, texts['codigo_wmo'] AS codigo_wmo, texts['uf'] AS uf,
       texts['regiao'] AS regiao,
       numbers['latitude'] AS latitude, numbers['longitude'] AS longitude,
       numbers['altitude_m'] AS altitude_m,
       if(texts['data'] SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(texts['data'] AS DATE), NULL)
           AS data,
       numbers['precipitacao_total_mm'] AS precipitacao_total_mm,
       numbers['temperatura_media_c'] AS temperatura_media_c,
       numbers['temperatura_maxima_c'] AS temperatura_maxima_c,
       numbers['temperatura_minima_c'] AS temperatura_minima_c,
       numbers['ponto_orvalho_medio_c'] AS ponto_orvalho_medio_c,
       numbers['umidade_media_pct'] AS umidade_media_pct,
       numbers['umidade_max_pct'] AS umidade_max_pct, numbers['umidade_min_pct'] AS umidade_min_pct,
       numbers['radiacao_total_kj_m2'] AS radiacao_total_kj_m2,
       numbers['rajada_maxima_ms'] AS rajada_maxima_ms,
       numbers['velocidade_vento_media_ms'] AS velocidade_vento_media_ms,
       if(numbers['horas_observadas'] % 1 = 0, try_cast(numbers['horas_observadas'] AS INT), NULL)
           AS horas_observadas,
       numbers['completude_pct'] AS completude_pct, texts['choveu'] AS choveu,
       texts['chuva_forte'] AS chuva_forte, texts['classe_chuva'] AS classe_chuva,
       texts['temperatura_extrema_alta'] AS temperatura_extrema_alta,
       texts['temperatura_extrema_baixa'] AS temperatura_extrema_baixa,
       numbers['amplitude_termica_c'] AS amplitude_termica_c,
       texts['ventania_extrema'] AS ventania_extrema, texts['vento_forte'] AS vento_forte,
       texts['classe_vento'] AS classe_vento, texts['umidade_muito_alta'] AS umidade_muito_alta,
       texts['umidade_baixa'] AS umidade_baixa,
       numbers['radiacao_total_mj_m2'] AS radiacao_total_mj_m2,
       texts['status_dados'] AS status_dados, year(data)::INT AS ano
FROM by_name
