-- uses: soil_layers
SELECT level, ano, regiao, uf, avg(carbon) AS carbono_medio_t_ha, count(carbon) AS n
FROM (
    SELECT 'year' AS level, ano, NULL AS regiao, NULL AS uf, carbono_solo_t_ha AS carbon
    FROM soil_layers
    UNION ALL
    SELECT 'region', NULL, regiao, NULL, carbono_solo_t_ha FROM soil_layers WHERE regiao IS NOT NULL
    UNION ALL
    SELECT 'year_region', ano, regiao, NULL, carbono_solo_t_ha
    FROM soil_layers WHERE regiao IS NOT NULL
    UNION ALL
    SELECT 'state', NULL, regiao, uf, carbono_solo_t_ha
    FROM soil_layers WHERE regiao IS NOT NULL AND uf IS NOT NULL
)
GROUP BY ALL
