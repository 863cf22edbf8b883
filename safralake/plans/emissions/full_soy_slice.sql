SELECT upper(fonte) AS fonte_metodologia, setor_de_emissao, categoria_emissora,
       sub_categoria_emissora, produto_ou_sistema, detalhamento, recorte, atividade_geral, bioma,
       emissao_remocao_bunker, gas, municipio, estado,
       [y2019, y2020, y2021, y2022, y2023, y2024] AS cells,
       [if(cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', cell::DOUBLE, NULL)
        FOR cell IN [trim(padded, E' \t\r\n') FOR padded IN cells]] AS tonnes,
       list_contains(cells, 'dados_nao_captados') AS uncaptured
FROM emission_inventory
WHERE produto_ou_sistema = 'Soja'
