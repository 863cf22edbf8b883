-- uses: municipal_panel, soil_classed_harvests
WITH leader AS (
    SELECT codigo_ibge FROM municipal_panel
    GROUP BY codigo_ibge ORDER BY coalesce(sum(producao_t), 0) DESC, codigo_ibge LIMIT 1
)
SELECT 'all' AS scenario, * FROM municipal_panel
UNION ALL SELECT 'sul_2024', * FROM municipal_panel WHERE regiao = 'Sul' AND ano = 2024
UNION ALL SELECT 'centro_oeste_2024', *
          FROM municipal_panel WHERE regiao = 'Centro-Oeste' AND ano = 2024
UNION ALL SELECT 'pr_rs_high_carbon', municipal_panel.*
          FROM municipal_panel JOIN soil_classed_harvests USING (codigo_ibge, ano)
          WHERE uf IN ('PR', 'RS') AND classe_solo = 'alto'
UNION ALL SELECT 'leader', * FROM municipal_panel JOIN leader USING (codigo_ibge)
