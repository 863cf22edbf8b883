-- uses: climate_fact, municipality_dimension
SELECT uf, ano, score_qualidade_climatica, qualidade_climatica_geral, count(*) AS municipalities,
       count(*) / sum(count(*)) OVER (PARTITION BY uf, ano) * 100 AS share_pct
FROM climate_fact JOIN municipality_dimension USING (codigo_ibge)
GROUP BY uf, ano, score_qualidade_climatica, qualidade_climatica_geral
