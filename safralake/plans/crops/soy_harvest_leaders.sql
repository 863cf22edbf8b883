-- uses: crop_layers
WITH totals AS (
    SELECT codigo_ibge, municipio, uf, coalesce(sum(quantidade_produzida_t), 0) AS producao_t,
           sum(area_plantada_ha) FILTER (area_colhida_ha IS NOT NULL) AS area_plantada_ha,
           sum(area_colhida_ha) FILTER (area_plantada_ha IS NOT NULL) AS area_colhida_ha
    FROM crop_layers WHERE cultura = 'soja' AND ano >= 2019 GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY producao_t DESC, codigo_ibge, municipio, uf)::INT AS position, *,
       if(area_plantada_ha > 0, area_colhida_ha / area_plantada_ha * 100, NULL)
           AS aproveitamento_area_pct
FROM totals
QUALIFY position <= 20
