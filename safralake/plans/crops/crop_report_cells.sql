-- uses: report_fields
WITH tagged AS (
    SELECT *, last_value(
        CASE WHEN contains(fields[1], 'Variável - Área plantada') THEN 'area_plantada_ha'
             WHEN contains(fields[1], 'Variável - Área colhida') THEN 'area_colhida_ha'
             WHEN contains(fields[1], 'Variável - Quantidade produzida')
                 THEN 'quantidade_produzida_t'
             WHEN contains(fields[1], 'Variável - Rendimento médio') THEN 'rendimento_medio_kg_ha'
             WHEN contains(fields[1], 'Variável - Valor da produção')
                 THEN 'valor_producao_mil_reais'
        END IGNORE NULLS) OVER (PARTITION BY arquivo ORDER BY linha) AS variavel
    FROM report_fields
)
SELECT arquivo, linha, fields[1] AS codigo_ibge, fields[2] AS municipio_original, variavel,
       (2018 + slot // 2)::INT AS ano, ['cana', 'soja'][slot % 2 + 1] AS cultura,
       fields[slot + 3] AS valor_texto,
       if(valor_texto SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', valor_texto::DOUBLE, NULL)
           AS valor
FROM tagged, range(14) AS slots(slot)
WHERE variavel IS NOT NULL AND len(fields) >= 16 AND fields[1] SIMILAR TO '\d{7}'
