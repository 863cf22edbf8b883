-- uses: crop_layers
WITH recomputed AS (
    SELECT *, quantidade_produzida_t * 1000 / nullif(area_colhida_ha, 0) AS implied FROM crop_layers
), entries AS (
    SELECT *, 'yield_gap' AS list_name,
           abs(implied - rendimento_medio_kg_ha) / nullif(rendimento_medio_kg_ha, 0) * 100 AS value
    FROM recomputed
    UNION ALL
    SELECT *, 'unharvested', area_nao_colhida_ha FROM recomputed WHERE area_nao_colhida_ha > 0
)
SELECT list_name,
       row_number() OVER (PARTITION BY list_name
                          ORDER BY value DESC, codigo_ibge, ano, cultura, municipio, uf)::INT
           AS position,
       codigo_ibge, municipio, uf, ano, cultura, implied AS rendimento_calculado_kg_ha, value
FROM entries
WHERE value IS NOT NULL
QUALIFY position <= 20
