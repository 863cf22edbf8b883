-- uses: soil_change_classes
SELECT grouped_by, label, count(*) AS municipios,
       count(*) / (SELECT count(*) FROM soil_change_classes) * 100 AS share_pct,
       avg(carbono_2019) AS carbono_2019_medio, avg(carbono_2024) AS carbono_2024_medio,
       avg(variacao_t_ha) AS variacao_media_t_ha, avg(variacao_pct) AS variacao_media_pct
FROM soil_change_classes UNPIVOT (label FOR grouped_by IN (regiao, classe))
GROUP BY grouped_by, label
