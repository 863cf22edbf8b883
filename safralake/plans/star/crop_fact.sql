-- uses: reported_cells, soil_layers
WITH soy AS (
    SELECT *
    FROM (FROM reported_cells
          WHERE cultura = 'soja' AND ano >= 2019
            AND uf IN ('DF', 'GO', 'MS', 'MT', 'PR', 'RS', 'SC'))
    PIVOT (arg_min(valor, place)
           FOR variavel IN ('area_plantada_ha', 'area_colhida_ha', 'quantidade_produzida_t',
                            'rendimento_medio_kg_ha', 'valor_producao_mil_reais')
           GROUP BY codigo_ibge, ano)
)
SELECT codigo_ibge::INT AS codigo_ibge, ano, area_plantada_ha, area_colhida_ha,
       area_plantada_ha - area_colhida_ha AS area_nao_colhida_ha,
       if(area_plantada_ha > 0, area_colhida_ha / area_plantada_ha * 100, NULL)
           AS aproveitamento_area_pct,
       quantidade_produzida_t, rendimento_medio_kg_ha, valor_producao_mil_reais,
       (SELECT avg(carbono_solo_t_ha) FROM soil_layers AS soil
        WHERE soil.codigo_ibge = soy.codigo_ibge AND soil.ano = soy.ano) AS carbono_solo_t_ha,
       (quantidade_produzida_t IS NOT NULL)::INT AS tem_dado_producao
FROM soy
