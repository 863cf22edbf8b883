-- uses: inventory_cells
SELECT setor_de_emissao AS setor, ano, coalesce(sum(tonnes), 0) AS emissao_t
FROM inventory_cells
WHERE fonte = 'ar6' AND gas = 'CO2e (t) GWP-AR6' AND setor_de_emissao IS NOT NULL
GROUP BY ano, ROLLUP (setor_de_emissao)
