-- uses: municipal_panel
WITH cells AS (
    SELECT codigo_ibge, ano, regiao, name, value
    FROM municipal_panel UNPIVOT INCLUDE NULLS (value FOR name IN (
        carbono_solo_t_ha, emissao_t, pct_cobertura_natural, precipitacao_mm, producao_t,
        rendimento_kg_ha, temperatura_c, umidade_pct))
), pairs AS (
    SELECT regiao, a.name AS variable_a, b.name AS variable_b,
           a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells AS a JOIN cells AS b USING (codigo_ibge, ano, regiao)
    WHERE a.name < b.name
)
SELECT regiao, variable_a, variable_b, count(x) AS n,
       if(max(x) - min(x) >= 1e-6 AND max(y) - min(y) >= 1e-6, corr(x, y), NULL) AS r
FROM pairs
GROUP BY ALL
