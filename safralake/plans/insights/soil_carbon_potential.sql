-- uses: crop_fact, study_cover
WITH latest AS (
    SELECT codigo_ibge, ano, area_plantada_ha,
           if(carbono_solo_t_ha > 0, carbono_solo_t_ha, NULL) AS stock
    FROM crop_fact WHERE quantidade_produzida_t > 0
    QUALIFY row_number() OVER (PARTITION BY codigo_ibge ORDER BY stock IS NULL, ano DESC) = 1
), cover AS (
    SELECT * REPLACE (try_cast(codigo_ibge AS INT) AS codigo_ibge)
    FROM study_cover WHERE codigo_ibge SIMILAR TO '\d{7}'
), biomes AS (
    SELECT codigo_ibge, bioma FROM cover WHERE bioma IS NOT NULL AND area_ha > 0
    GROUP BY codigo_ibge, bioma
    QUALIFY row_number() OVER (
        PARTITION BY codigo_ibge ORDER BY sum(try_cast(area_ha AS DECIMAL(24, 6))) DESC, bioma
    ) = 1
), mapped AS (
    SELECT codigo_ibge, ano, sum(area_ha) AS soy_ha FROM cover WHERE subclasse = 'Soja' GROUP BY ALL
)
SELECT codigo_ibge, ano, bioma, if(area_plantada_ha > 0, area_plantada_ha, soy_ha) AS area_soja_ha,
       stock AS carbono_solo_t_ha,
       quantile_cont(stock, 0.9) OVER (PARTITION BY bioma) AS carbono_atingivel_t_ha,
       greatest(carbono_atingivel_t_ha, stock) - stock AS potencial_t_ha,
       potencial_t_ha * area_soja_ha AS potencial_carbono_t,
       potencial_carbono_t * 44 / 12 AS potencial_co2e_t
FROM latest LEFT JOIN biomes USING (codigo_ibge) LEFT JOIN mapped USING (codigo_ibge, ano)
