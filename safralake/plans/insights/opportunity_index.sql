-- uses: municipal_panel
WITH scaled AS (
    SELECT codigo_ibge, ano, pillar,
           CASE WHEN value IS NULL THEN NULL
                WHEN max(value) OVER cohort - min(value) OVER cohort < 1e-6 THEN 0.5
                ELSE (value - min(value) OVER cohort)
                     / (max(value) OVER cohort - min(value) OVER cohort) END AS share
    FROM (FROM municipal_panel WHERE producao_t > 0) UNPIVOT INCLUDE NULLS (value FOR pillar IN (
        rendimento_kg_ha, precipitacao_mm, emissao_t, carbono_solo_t_ha, pct_cobertura_natural))
    WINDOW cohort AS (PARTITION BY ano, pillar)
), scored AS (
    SELECT codigo_ibge, ano, count(share)::INT AS pillars_used,
           100 * avg(if(pillar = 'emissao_t', 1 - share, share)) AS score
    FROM scaled GROUP BY ALL
)
SELECT *, ['baixa', 'media', 'alta'][
           1 + 3 * (dense_rank() OVER (PARTITION BY ano ORDER BY score NULLS LAST) - 1)
               // nullif(count(DISTINCT score) OVER (PARTITION BY ano), 0)] AS classe
FROM scored
