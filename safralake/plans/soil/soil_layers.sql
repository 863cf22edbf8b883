SELECT trim(cd_mun, E' \t\r\n') AS codigo_ibge, trim(nm_mun, E' \t\r\n') AS municipio,
       trim(sigla_uf, E' \t\r\n') AS uf,
       CASE trim(sigla_rg, E' \t\r\n')
            WHEN 'N' THEN 'Norte' WHEN 'NE' THEN 'Nordeste' WHEN 'SE' THEN 'Sudeste'
            WHEN 'S' THEN 'Sul' WHEN 'CO' THEN 'Centro-Oeste'
            ELSE trim(sigla_rg, E' \t\r\n') END AS regiao,
       year_column[-4:]::INT AS ano, nullif(area_km2, 'NaN') AS area_km2,
       nullif(carbon, 'NaN') AS carbono_solo_t_ha,
       if(carbono_solo_t_ha IS NULL, 'dados_nao_captados', 'disponivel') AS status_dado
FROM soil_carbon UNPIVOT INCLUDE NULLS (carbon FOR year_column IN (COLUMNS('carbon_\d+')))
