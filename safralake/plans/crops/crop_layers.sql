-- uses: reported_cells
SELECT codigo_ibge, municipio, uf,
       CASE WHEN uf IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
            WHEN uf IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
            WHEN uf IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
            WHEN uf IN ('PR', 'RS', 'SC') THEN 'Sul'
            WHEN uf IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste' END AS regiao,
       ano, cultura, area_plantada_ha, area_colhida_ha,
       area_plantada_ha - area_colhida_ha AS area_nao_colhida_ha,
       if(area_plantada_ha > 0, area_colhida_ha / area_plantada_ha * 100, NULL)
           AS aproveitamento_area_pct,
       quantidade_produzida_t, rendimento_medio_kg_ha, valor_producao_mil_reais
FROM reported_cells PIVOT (
    arg_min(valor, place)
    FOR variavel IN ('area_plantada_ha', 'area_colhida_ha', 'quantidade_produzida_t',
                     'rendimento_medio_kg_ha', 'valor_producao_mil_reais')
    GROUP BY codigo_ibge, municipio, uf, ano, cultura)
