-- uses: municipality_dimension, crop_fact, climate_fact, cover_fact, soy_emissions_by_code
-- The panel from the rows that the star stores, rounded by way of text so that halves go up.
WITH places AS (
    SELECT codigo_ibge, unnest(range(2019, 2025))::INT AS ano, municipio, uf, regiao,
           COLUMNS('itude$')::VARCHAR::DECIMAL(18, 6)::DOUBLE
    FROM municipality_dimension
    WHERE (length(municipio) > 100 OR round(abs(area_km2), 3) >= 1e7
           OR round(greatest(abs(latitude), abs(longitude)), 6) >= 1e3) IS NOT TRUE
), crops AS (
    SELECT codigo_ibge, ano,
           quantidade_produzida_t::VARCHAR::DECIMAL(18, 2)::DOUBLE AS producao_t,
           rendimento_medio_kg_ha::VARCHAR::DECIMAL(18, 2)::DOUBLE AS rendimento,
           carbono_solo_t_ha::VARCHAR::DECIMAL(18, 2)::DOUBLE AS carbono
    FROM crop_fact
    WHERE (greatest(abs(area_plantada_ha), abs(area_colhida_ha), abs(area_nao_colhida_ha)) >= 1e10
           OR greatest(abs(quantidade_produzida_t), abs(valor_producao_mil_reais)) >= 1e12
           OR round(abs(aproveitamento_area_pct), 2) >= 1e4 OR abs(rendimento_medio_kg_ha) >= 1e8
           OR abs(carbono_solo_t_ha) >= 1e6) IS NOT TRUE
), climate AS (
    SELECT codigo_ibge, ano, precipitacao_anual_mm::VARCHAR::DECIMAL(18, 2)::DOUBLE AS chuva
    FROM climate_fact
    WHERE (abs(precipitacao_anual_mm) >= 1e6
           OR greatest(abs(temperatura_media_anual_c), abs(umidade_media_anual_pct)) >= 1e3)
          IS NOT TRUE
), cover AS (
    SELECT codigo_ibge, ano, pct_cobertura_natural::VARCHAR::DECIMAL(18, 3)::DOUBLE AS cobertura
    FROM cover_fact
    WHERE (greatest(abs(area_agricultura_ha), abs(area_soja_mapbiomas_ha),
                    abs(area_cobertura_natural_ha), abs(area_pastagem_ha)) >= 1e10
           OR round(greatest(abs(pct_agricultura), abs(pct_soja_mapbiomas),
                             abs(pct_cobertura_natural), abs(pct_pastagem)), 3) >= 1e3
           OR length(biomas_presentes) > 100) IS NOT TRUE
), emissions AS (
    SELECT codigo_ibge, ano, sum(emissao_t::VARCHAR::DECIMAL(18, 2))::DOUBLE AS emissao_t
    FROM soy_emissions_by_code
    WHERE metodologia = 'AR6' AND metrica = 'GWP'
      AND (tipo_emissao IS NULL OR length(bioma) > 30 OR abs(emissao_t) >= 1e14) IS NOT TRUE
    GROUP BY ALL
)
FROM places
LEFT JOIN crops USING (codigo_ibge, ano)
LEFT JOIN climate USING (codigo_ibge, ano)
LEFT JOIN cover USING (codigo_ibge, ano)
LEFT JOIN emissions USING (codigo_ibge, ano)
