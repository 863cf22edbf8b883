-- uses: municipality_dimension, crop_fact, climate_fact, cover_fact, soy_emissions_by_code
SELECT codigo_ibge, ano, municipio, uf, regiao, bioma, area_plantada_ha,
       quantidade_produzida_t AS producao_t, rendimento_medio_kg_ha AS rendimento_kg_ha,
       carbono_solo_t_ha, precipitacao_anual_mm AS precipitacao_mm,
       temperatura_media_anual_c AS temperatura_c, umidade_media_anual_pct AS umidade_pct,
       area_cobertura_natural_ha, pct_cobertura_natural, emissao_t
FROM (SELECT *, unnest(range(2019, 2025))::INT AS ano FROM municipality_dimension)
LEFT JOIN crop_fact USING (codigo_ibge, ano)
LEFT JOIN climate_fact USING (codigo_ibge, ano)
LEFT JOIN cover_fact USING (codigo_ibge, ano)
LEFT JOIN (SELECT codigo_ibge, ano, sum(emissao_t) AS emissao_t FROM soy_emissions_by_code
           WHERE metodologia = 'AR6' AND metrica = 'GWP' GROUP BY ALL) USING (codigo_ibge, ano)
