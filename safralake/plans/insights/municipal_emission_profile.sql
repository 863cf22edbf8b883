-- uses: inventory_cells, emission_name_resolution, municipality_dimension, crop_fact
WITH cells AS (
    SELECT names.codigo_ibge, rows.*, emissao_remocao_bunker = 'Emissão' AS emitted
    FROM inventory_cells AS rows
    LEFT JOIN emission_name_resolution AS names USING (municipio, estado)
    WHERE fonte = 'ar6' AND gas = 'CO2e (t) GWP-AR6' AND ano >= 2019
      AND emissao_remocao_bunker IN ('Emissão', 'Remoção')
), sums AS (
    SELECT codigo_ibge, ano,
           coalesce(sum(tonnes) FILTER (emitted), 0) AS emissoes_t,
           coalesce(sum(tonnes) FILTER (NOT emitted), 0) AS remocoes_t,
           coalesce(sum(tonnes), 0) AS liquidas_t,
           coalesce(sum(tonnes) FILTER (emitted AND setor_de_emissao = 'Agropecuária'), 0)
               AS agropecuaria_t,
           coalesce(sum(tonnes) FILTER (emitted AND produto_ou_sistema = 'Soja'), 0) AS soja_t,
           if(emissoes_t > 0, soja_t / emissoes_t * 100, NULL) AS soy_share_pct
    FROM cells GROUP BY codigo_ibge, ano
), leaders AS (
    SELECT codigo_ibge, ano, categoria_emissora
    FROM cells WHERE emitted AND categoria_emissora IS NOT NULL
    GROUP BY codigo_ibge, ano, categoria_emissora HAVING sum(tonnes) > 0
    QUALIFY row_number() OVER (PARTITION BY codigo_ibge, ano
                               ORDER BY sum(tonnes::DECIMAL(38, 9)) DESC, categoria_emissora) = 1
), balances AS (
    SELECT sums.*, categoria_emissora AS leading_category
    FROM sums LEFT JOIN leaders
      ON sums.codigo_ibge IS NOT DISTINCT FROM leaders.codigo_ibge AND sums.ano = leaders.ano
)
SELECT codigo_ibge, ano, uf, quantidade_produzida_t AS producao_t,
       balances.* EXCLUDE (codigo_ibge, ano)
FROM (SELECT codigo_ibge, uf, unnest(range(2019, 2025))::INT AS ano FROM municipality_dimension)
LEFT JOIN crop_fact USING (codigo_ibge, ano)
FULL JOIN balances USING (codigo_ibge, ano)
