-- uses: scenario_rows, cover_fact, climate_fact
WITH by_place AS (
    SELECT *, unnest(['total', regiao, uf]) AS item, producao_t > 0 AND emissao_t IS NOT NULL AS paired
    FROM scenario_rows
), areas AS (
    SELECT scenario, ano, sum(COLUMNS('^area_'))
    FROM (SELECT scenario, codigo_ibge, ano FROM scenario_rows)
    LEFT JOIN cover_fact USING (codigo_ibge, ano)
    GROUP BY scenario, ano
), origins AS (
    SELECT scenario, ano, coalesce(origem_precipitacao, 'sem_dado') AS origin,
           unnest(['observado', 'interpolado', 'sem_dado']) AS item
    FROM scenario_rows JOIN climate_fact USING (codigo_ibge, ano)
)
SELECT scenario, ano, 'ranking' AS page, codigo_ibge::VARCHAR AS item,
       (rank() OVER (PARTITION BY scenario, ano ORDER BY producao_t DESC))::DOUBLE AS value
FROM scenario_rows WHERE producao_t IS NOT NULL
UNION ALL SELECT scenario, ano, 'production', item, sum(producao_t) FROM by_place GROUP BY ALL
UNION ALL SELECT scenario, ano, 'intensity', item,
                 sum(emissao_t) FILTER (paired) / sum(producao_t) FILTER (paired)
          FROM by_place GROUP BY ALL
UNION ALL SELECT scenario, ano, 'land_use', item, value
          FROM areas UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS('^area_')))
UNION ALL SELECT scenario, ano, 'reliability', item, avg(100 * (origin = item)::INT)
          FROM origins GROUP BY ALL
