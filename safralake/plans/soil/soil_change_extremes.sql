-- uses: soil_change_classes
SELECT list_name,
       row_number() OVER (PARTITION BY list_name
                          ORDER BY direction * variacao_pct,
                                   codigo_ibge, municipio, uf, regiao)::INT
           AS position,
       soil_change_classes.* EXCLUDE (classe)
FROM soil_change_classes, (VALUES ('gains', -1), ('losses', 1)) AS lists(list_name, direction)
WHERE variacao_pct IS NOT NULL
QUALIFY position <= 20
