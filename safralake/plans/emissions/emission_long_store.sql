-- uses: inventory_cells
SELECT fonte, gas, ano,
       CASE WHEN tonnes IS NOT NULL THEN 'number'
            WHEN cell = 'dados_nao_captados' THEN 'marker'
            WHEN coalesce(bare, '') = '' THEN 'blank'
            ELSE 'invalid' END AS status,
       count(*) AS cells, sum(tonnes) AS total_t
FROM inventory_cells
GROUP BY ALL
