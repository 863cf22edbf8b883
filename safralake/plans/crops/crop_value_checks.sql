-- uses: crop_layers
SELECT cultura, measure, count(*) - count(value) AS missing,
       count(*) FILTER (value < 0) AS negative, count(*) FILTER (value = 0) AS zero,
       count(*) FILTER (value > 0) AS positive,
       if(measure = 'aproveitamento_area_pct', count(*) FILTER (value > 100), NULL) AS over_100
FROM crop_layers UNPIVOT INCLUDE NULLS (value FOR measure IN (
    area_plantada_ha, area_colhida_ha, area_nao_colhida_ha, aproveitamento_area_pct,
    quantidade_produzida_t, rendimento_medio_kg_ha, valor_producao_mil_reais))
GROUP BY cultura, measure
