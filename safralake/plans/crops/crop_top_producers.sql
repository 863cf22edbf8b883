-- uses: crop_layers
WITH totals AS (
    SELECT cultura, 'municipality' AS level, codigo_ibge, municipio, uf,
           coalesce(sum(quantidade_produzida_t), 0) AS producao_t
    FROM crop_layers GROUP BY ALL
    UNION ALL
    SELECT cultura, 'state', NULL, NULL, uf, coalesce(sum(quantidade_produzida_t), 0)
    FROM crop_layers GROUP BY ALL
)
SELECT cultura, level,
       row_number() OVER (PARTITION BY cultura, level
                          ORDER BY producao_t DESC, codigo_ibge, municipio, uf)::INT AS position,
       codigo_ibge, municipio, uf, producao_t
FROM totals
QUALIFY position <= if(level = 'state', 10, 20)
