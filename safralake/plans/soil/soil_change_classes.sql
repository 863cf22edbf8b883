-- uses: soil_layers
WITH ends AS (
    SELECT codigo_ibge, municipio, uf, regiao,
           avg(carbono_solo_t_ha) FILTER (ano = 2019) AS carbono_2019,
           avg(carbono_solo_t_ha) FILTER (ano = 2024) AS carbono_2024
    FROM soil_layers
    WHERE COLUMNS(['codigo_ibge', 'municipio', 'uf', 'regiao', 'carbono_solo_t_ha']) IS NOT NULL
    GROUP BY ALL
)
SELECT *, carbono_2024 - carbono_2019 AS variacao_t_ha,
       if(carbono_2019 > 0, variacao_t_ha / carbono_2019 * 100, NULL) AS variacao_pct,
       CASE WHEN variacao_pct IS NULL THEN 'nao_calculavel'
            WHEN variacao_pct > 1 + 1e-10 THEN 'aumento'
            WHEN variacao_pct < -1 - 1e-10 THEN 'reducao'
            ELSE 'estavel' END AS classe
FROM ends
