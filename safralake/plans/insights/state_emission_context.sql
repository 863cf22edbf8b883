-- uses: state_emission_fact, soy_emissions_by_code, municipality_dimension
SELECT uf, ano, estado, coalesce(municipalities, 0) AS municipalities, emissao_municipal_t,
       taxa_emissao, taxa_ic_inferior, taxa_ic_superior,
       emissao_absoluta, emissao_ic_inferior, emissao_ic_superior
FROM (SELECT *, unnest(range(2019, 2025))::INT AS ano FROM state_emission_fact)
LEFT JOIN (SELECT uf, ano, count(DISTINCT codigo_ibge) AS municipalities,
                  sum(emissao_t) AS emissao_municipal_t
           FROM soy_emissions_by_code JOIN municipality_dimension USING (codigo_ibge)
           WHERE metodologia = 'AR6' AND metrica = 'GWP' GROUP BY ALL) USING (uf, ano)
