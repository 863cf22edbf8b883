-- uses: crop_layers
WITH places AS (
    SELECT level, if(level = 'total', NULL, regiao) AS regiao, if(level = 'state', uf, NULL) AS uf,
           cultura, ano, coalesce(sum(quantidade_produzida_t), 0) AS producao_t,
           count(DISTINCT codigo_ibge) AS municipalities
    FROM crop_layers, (VALUES ('total'), ('region'), ('state')) AS levels(level)
    WHERE level <> 'region' OR crop_layers.regiao IS NOT NULL
    GROUP BY ALL
)
SELECT places.*, places.producao_t / nullif(total.producao_t, 0) * 100 AS share_pct
FROM places JOIN places AS total USING (cultura, ano)
WHERE total.level = 'total'
