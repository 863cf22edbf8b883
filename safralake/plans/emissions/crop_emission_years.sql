-- uses: inventory_cells
SELECT produto_ou_sistema AS cultura, ano, coalesce(sum(tonnes), 0) AS tonnes
FROM inventory_cells
WHERE fonte = 'ar6' AND gas = 'CO2e (t) GWP-AR6' AND atividade_geral = 'Agricultura'
  AND produto_ou_sistema IN ('Algodão', 'Arroz', 'Cana-de-açúcar', 'Feijão', 'Mandioca', 'Milho',
                             'Soja', 'Trigo', 'Outras culturas')
GROUP BY ALL
