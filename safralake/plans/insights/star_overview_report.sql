-- uses: stored_panel
WITH leader AS (
    SELECT codigo_ibge FROM stored_panel
    GROUP BY codigo_ibge ORDER BY coalesce(sum(producao_t), 0) DESC, codigo_ibge LIMIT 1
), rich_soil AS (
    FROM stored_panel WHERE carbono IS NOT NULL
    QUALIFY 3 * (rank() OVER (PARTITION BY ano ORDER BY carbono) - 1)
            >= 2 * count(*) OVER (PARTITION BY ano)
), selected AS (
    SELECT 'all' AS scenario, * FROM stored_panel
    UNION ALL SELECT 'sul_2024', * FROM stored_panel WHERE regiao = 'Sul' AND ano = 2024
    UNION ALL SELECT 'centro_oeste_2024', *
              FROM stored_panel WHERE regiao = 'Centro-Oeste' AND ano = 2024
    UNION ALL SELECT 'pr_rs_high_carbon', * FROM rich_soil WHERE uf IN ('PR', 'RS')
    UNION ALL SELECT 'leader', * FROM stored_panel JOIN leader USING (codigo_ibge)
), scaled AS (
    SELECT scenario, codigo_ibge, ano, pillar,
           CASE WHEN value IS NULL THEN NULL
                WHEN max(value) OVER cohort - min(value) OVER cohort < 1e-6 THEN 0.5
                ELSE (value - min(value) OVER cohort)
                     / (max(value) OVER cohort - min(value) OVER cohort) END AS share
    FROM (FROM selected WHERE producao_t > 0)
    UNPIVOT INCLUDE NULLS (value FOR pillar IN (rendimento, chuva, emissao_t, carbono, cobertura))
    WINDOW cohort AS (PARTITION BY scenario, ano, pillar)
), scored AS (
    SELECT scenario, codigo_ibge, ano, count(share)::INT AS pillars_used,
           100 * avg(if(pillar = 'emissao_t', 1 - share, share)) AS score
    FROM scaled GROUP BY ALL
)
SELECT scenario, codigo_ibge, ano, municipio, uf, latitude, longitude, producao_t, emissao_t,
       pillars_used, score, avg(score) OVER (PARTITION BY scenario, ano) AS gauge
FROM selected LEFT JOIN scored USING (scenario, codigo_ibge, ano)
