-- uses: municipal_panel
SELECT level, place, ano, count(*) AS municipalities, count(*) FILTER (producao_t > 0) AS producers,
       sum(area_plantada_ha) AS area_plantada_ha, sum(producao_t) AS producao_t,
       sum(area_cobertura_natural_ha) AS area_cobertura_natural_ha, sum(emissao_t) AS emissao_t
FROM (SELECT *, unnest(['total', 'region', 'state', 'municipality', 'biome']) AS level,
             unnest(['total', regiao, uf, codigo_ibge::VARCHAR, bioma]) AS place
      FROM municipal_panel)
GROUP BY ALL
