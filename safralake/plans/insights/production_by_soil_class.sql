-- uses: soil_classed_harvests
SELECT ano, classe_solo, count(*) AS municipalities,
       coalesce(sum(area_plantada_ha), 0) AS area_plantada_ha,
       coalesce(sum(quantidade_produzida_t), 0) AS producao_t,
       avg(rendimento_medio_kg_ha) AS rendimento_medio_kg_ha,
       avg(carbono_solo_t_ha) AS carbono_medio_t_ha
FROM soil_classed_harvests
GROUP BY ALL
