-- uses: soil_layers
SELECT ano, count(*) - count(carbono_solo_t_ha) AS missing,
       count(*) FILTER (carbono_solo_t_ha < 0) AS negative,
       count(*) FILTER (carbono_solo_t_ha = 0) AS zero,
       count(*) FILTER (carbono_solo_t_ha > 0) AS positive,
       count(*) FILTER (isinf(carbono_solo_t_ha)) AS infinite
FROM soil_layers
GROUP BY ano
