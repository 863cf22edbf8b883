-- uses: crop_fact, municipality_dimension
WITH totals AS (
    SELECT regiao, ano, count(*) FILTER (quantidade_produzida_t > 0) AS producers,
           coalesce(sum(quantidade_produzida_t), 0) AS producao_t,
           weighted_avg(if(area_colhida_ha > 0,
                           quantidade_produzida_t * 1000 / area_colhida_ha, NULL),
                        area_colhida_ha) AS rendimento_kg_ha
    FROM crop_fact JOIN municipality_dimension USING (codigo_ibge) GROUP BY ALL
)
SELECT * EXCLUDE (previous) REPLACE (nullif(rendimento_kg_ha, 'NaN') AS rendimento_kg_ha),
       producao_t / nullif(sum(producao_t) OVER (PARTITION BY ano), 0) * 100 AS share_pct,
       (producao_t / nullif(previous, 0) - 1) * 100 AS yoy_pct
FROM totals
LEFT JOIN (SELECT regiao, ano + 1 AS ano, producao_t AS previous FROM totals) USING (regiao, ano)
