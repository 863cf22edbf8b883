-- uses: scenario_rows
SELECT scenario, count(DISTINCT codigo_ibge) AS municipalities, sum(producao_t) AS producao_t,
       sum(emissao_t) AS emissao_t, avg(rendimento_kg_ha) AS rendimento_kg_ha,
       avg(carbono_solo_t_ha) AS carbono_solo_t_ha, avg(precipitacao_mm) AS precipitacao_mm,
       avg(pct_cobertura_natural) AS pct_cobertura_natural
FROM unnest(['all', 'sul_2024', 'centro_oeste_2024', 'pr_rs_high_carbon', 'leader']) AS s(scenario)
LEFT JOIN scenario_rows USING (scenario)
GROUP BY scenario
