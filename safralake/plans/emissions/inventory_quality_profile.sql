-- uses: inventory_cells
SELECT fonte, count(*) FILTER (ano = 2024) AS linhas,
       count(*) FILTER (ano = 2024 AND municipio IS NULL) AS nulos_municipio,
       count(*) FILTER (cell = 'dados_nao_captados') AS total_dados_nao_captados,
       count(*) FILTER (ano <= 1973 AND cell IS NULL) AS nulos_1970_1973
FROM inventory_cells
GROUP BY fonte
