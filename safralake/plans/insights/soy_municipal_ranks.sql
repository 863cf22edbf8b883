-- uses: crop_fact
WITH producers AS (
    SELECT codigo_ibge, ano, quantidade_produzida_t AS producao_t, rendimento_medio_kg_ha AS yield
    FROM crop_fact WHERE quantidade_produzida_t IS NOT NULL
)
SELECT codigo_ibge, ano, producao_t, rank() OVER largest_first AS production_rank,
       if(yield IS NULL, NULL, rank() OVER (PARTITION BY ano ORDER BY yield DESC)) AS yield_rank,
       sum(producao_t) OVER largest_first / nullif(sum(producao_t) OVER (PARTITION BY ano), 0) * 100
           AS cumulative_share_pct,
       (producao_t - previous) / nullif(previous, 0) * 100 AS yoy_pct
FROM producers
LEFT JOIN (SELECT codigo_ibge, ano + 1 AS ano, producao_t AS previous FROM producers)
    USING (codigo_ibge, ano)
WINDOW largest_first AS (PARTITION BY ano ORDER BY producao_t DESC)
