SELECT column_name, value, count(*) AS row_count
FROM (SELECT *, atividade_geral = 'Agricultura' AS is_crop FROM emission_inventory)
     UNPIVOT (value FOR column_name IN
              (setor_de_emissao, bioma, estado, atividade_geral, produto_ou_sistema))
WHERE fonte = 'ar6' AND (is_crop OR column_name <> 'produto_ou_sistema')
GROUP BY ALL
