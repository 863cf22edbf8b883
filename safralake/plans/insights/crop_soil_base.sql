-- uses: reported_cells, crop_layers, soil_layers
WITH measures AS (
    FROM (FROM reported_cells WHERE ano >= 2019)
    PIVOT (arg_min(valor, place)
           FOR variavel IN ('area_plantada_ha', 'area_colhida_ha', 'quantidade_produzida_t',
                            'rendimento_medio_kg_ha', 'valor_producao_mil_reais')
           GROUP BY codigo_ibge, ano, cultura)
), names AS (
    SELECT codigo_ibge, municipio, uf, regiao, ano, cultura FROM crop_layers
    QUALIFY row_number() OVER (PARTITION BY codigo_ibge, ano, cultura ORDER BY municipio, uf) = 1
), carbon AS (
    SELECT codigo_ibge, ano, avg(carbono_solo_t_ha) AS carbono_solo_t_ha,
           if(count(soil_layers.carbono_solo_t_ha) > 0, 'disponivel', 'dados_nao_captados') AS status
    FROM soil_layers GROUP BY codigo_ibge, ano
)
SELECT * EXCLUDE (status), coalesce(status, 'sem_correspondencia') AS status_solo,
       if(carbono_solo_t_ha IS NULL, 'sem_dado', ['baixo', 'medio', 'alto'][
           1 + 3 * (rank() OVER (PARTITION BY cultura, ano ORDER BY carbono_solo_t_ha) - 1)
               // count(carbono_solo_t_ha) OVER (PARTITION BY cultura, ano)]) AS classe_solo
FROM names JOIN measures USING (codigo_ibge, ano, cultura) LEFT JOIN carbon USING (codigo_ibge, ano)
