-- uses: soil_layers
SELECT codigo_ibge, municipio, uf, regiao, count(DISTINCT ano)::INT AS missing_years,
       array_to_string(list_sort(list(DISTINCT ano)), ',') AS years
FROM soil_layers
WHERE carbono_solo_t_ha IS NULL
GROUP BY ALL
