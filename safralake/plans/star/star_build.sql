-- uses: municipality_dimension, crop_fact, climate_fact, cover_fact
-- uses: soy_emissions_by_code, state_emission_fact
-- A null in "breaks" comes from an empty optional column, which is no fault.
WITH built AS (
    SELECT 'dim_municipio' AS tabela, codigo_ibge,
           length(municipio) > 100 OR round(abs(area_km2), 3) >= 1e7
           OR round(greatest(abs(latitude), abs(longitude)), 6) >= 1e3 AS breaks
    FROM municipality_dimension
    UNION ALL
    SELECT 'dim_tempo', NULL, false FROM range(2019, 2025)
    UNION ALL
    SELECT 'fato_soja', codigo_ibge,
           greatest(abs(area_plantada_ha), abs(area_colhida_ha), abs(area_nao_colhida_ha)) >= 1e10
           OR greatest(abs(quantidade_produzida_t), abs(valor_producao_mil_reais)) >= 1e12
           OR round(abs(aproveitamento_area_pct), 2) >= 1e4 OR abs(rendimento_medio_kg_ha) >= 1e8
           OR abs(carbono_solo_t_ha) >= 1e6
    FROM crop_fact
    UNION ALL
    SELECT 'fato_clima', codigo_ibge,
           abs(precipitacao_anual_mm) >= 1e6
           OR greatest(abs(temperatura_media_anual_c), abs(umidade_media_anual_pct)) >= 1e3
    FROM climate_fact
    UNION ALL
    SELECT 'fato_cobertura', codigo_ibge,
           greatest(abs(area_agricultura_ha), abs(area_soja_mapbiomas_ha),
                    abs(area_cobertura_natural_ha), abs(area_pastagem_ha)) >= 1e10
           OR round(greatest(abs(pct_agricultura), abs(pct_soja_mapbiomas),
                             abs(pct_cobertura_natural), abs(pct_pastagem)), 3) >= 1e3
           OR length(biomas_presentes) > 100
    FROM cover_fact
    UNION ALL
    SELECT 'fato_emissao_soja', codigo_ibge,
           metrica || tipo_emissao IS NULL OR greatest(length(metodologia), length(metrica)) > 10
           OR length(bioma) > 30 OR abs(emissao_t) >= 1e14
    FROM soy_emissions_by_code
    UNION ALL
    SELECT 'fato_emissao_estado', NULL, length(estado) > 30 FROM state_emission_fact
), screened AS (
    SELECT tabela, codigo_ibge,
           breaks IS NOT TRUE AND (codigo_ibge IS NULL OR codigo_ibge IN (
               SELECT codigo_ibge FROM built WHERE tabela = 'dim_municipio' AND breaks IS NOT TRUE))
               AS sound
    FROM built
)
SELECT tabela, count(*) AS rows_built, count(*) FILTER (sound) AS rows_stored,
       count(*) FILTER (NOT sound) AS rows_quarantined,
       if(tabela IN ('dim_tempo', 'fato_emissao_estado'), NULL,
          count(DISTINCT codigo_ibge) FILTER (sound)) AS municipalities
FROM screened
GROUP BY tabela
