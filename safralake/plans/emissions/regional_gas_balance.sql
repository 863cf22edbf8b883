-- uses: inventory_cells
WITH flows AS (
    SELECT *, unnest(['state', 'region', 'total']) AS level
    FROM inventory_cells
    WHERE gas IS NOT NULL AND emissao_remocao_bunker IN ('Emissão', 'Remoção')
)
SELECT level,
       CASE WHEN level = 'total' THEN level
            WHEN level = 'state' THEN estado
            WHEN estado IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
            WHEN estado IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
            WHEN estado IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
            WHEN estado IN ('PR', 'RS', 'SC') THEN 'Sul'
            WHEN estado IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste' END AS place,
       fonte, gas, setor_de_emissao, ano,
       coalesce(sum(tonnes) FILTER (emissao_remocao_bunker = 'Emissão'), 0) AS emissoes_t,
       coalesce(sum(tonnes) FILTER (emissao_remocao_bunker = 'Remoção'), 0) AS remocoes_t,
       coalesce(sum(tonnes), 0) AS liquidas_t
FROM flows
GROUP BY ALL
