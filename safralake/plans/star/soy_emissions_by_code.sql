-- uses: soy_emission_years, emission_name_resolution
-- The emission fact without its surrogate id.
SELECT codigo_ibge, ano, fonte_metodologia AS metodologia,
       CASE WHEN gas SIMILAR TO 'CO2e \(t\) G[WT]P.*' THEN gas[10:12]
            WHEN gas LIKE '% (t)' THEN gas[:-5] END
           AS metrica,
       CASE WHEN gas SIMILAR TO 'CO2e \(t\) G[WT]P.*' THEN 'tCO2e'
            WHEN gas LIKE '% (t)' THEN 't' END
           AS unidade,
       CASE WHEN recorte LIKE 'Diretas%' THEN 'Diretas'
            WHEN recorte LIKE 'Indiretas%' THEN 'Indiretas' END AS tipo_emissao,
       bioma, tonnes AS emissao_t
FROM soy_emission_years LEFT JOIN emission_name_resolution USING (municipio, estado)
