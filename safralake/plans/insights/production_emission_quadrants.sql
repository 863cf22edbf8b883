-- uses: municipal_panel
SELECT codigo_ibge, ano, producao_t, emissao_t,
       median(producao_t) OVER (PARTITION BY ano) AS median_producao_t,
       median(emissao_t) OVER (PARTITION BY ano) AS median_emissao_t,
       if(producao_t > median_producao_t, 'high', 'low') || '_production_'
           || if(emissao_t > median_emissao_t, 'high', 'low') || '_emission' AS quadrant
FROM municipal_panel
WHERE producao_t > 0 AND emissao_t IS NOT NULL
