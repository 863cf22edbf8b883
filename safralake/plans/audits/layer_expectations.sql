-- uses: crop_layers, soil_layers
WITH crop AS (
    SELECT count(*) FILTER (codigo_ibge || uf || regiao IS NULL) AS keys_filled,
           coalesce(sum(len([v FOR v IN [area_plantada_ha, area_colhida_ha, quantidade_produzida_t,
                                         rendimento_medio_kg_ha, valor_producao_mil_reais]
                             IF v < 0])), 0) AS non_negative,
           count(*) - count(DISTINCT (codigo_ibge, ano, cultura)) AS unique_key,
           if(min(ano) = 2018 AND max(ano) = 2024, 0, 1) AS year_bounds,
           2 - count(DISTINCT cultura) FILTER (ano >= 2019) AS crop_set
    FROM crop_layers
), soil AS (
    SELECT count(*) FILTER (codigo_ibge || uf || regiao IS NULL) AS keys_filled,
           count(*) FILTER (carbono_solo_t_ha < 0) AS non_negative,
           count(*) - count(DISTINCT (codigo_ibge, ano)) AS unique_key,
           if(min(ano) = 2019 AND max(ano) = 2024, 0, 1) AS year_bounds,
           abs(count(DISTINCT uf) - 27) AS state_count,
           abs(count(DISTINCT regiao) - 5) AS region_count
    FROM soil_layers
)
SELECT layer, rule, violations::BIGINT AS violations, violations = 0 AS passed
FROM (SELECT 'crop' AS layer, * FROM crop UNPIVOT (violations FOR rule IN (COLUMNS(*)))
      UNION ALL
      SELECT 'soil', * FROM soil UNPIVOT (violations FOR rule IN (COLUMNS(*))))
