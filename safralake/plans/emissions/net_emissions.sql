-- uses: inventory_cells
SELECT estado, municipio, setor_de_emissao, categoria_emissora, ano,
       coalesce(sum(tonnes) FILTER (emissao_remocao_bunker = 'Emissão'), 0) AS emissoes_t,
       coalesce(sum(tonnes) FILTER (emissao_remocao_bunker = 'Remoção'), 0) AS remocoes_t,
       coalesce(sum(tonnes), 0) AS liquidas_t
FROM inventory_cells
WHERE fonte = 'ar6' AND gas = 'CO2e (t) GWP-AR6' AND ano >= 2019
  AND emissao_remocao_bunker IN ('Emissão', 'Remoção')
GROUP BY ALL
