-- uses: municipal_panel
WITH ratios AS (
    SELECT codigo_ibge, ano, producao_t, emissao_t, emissao_t / producao_t AS intensity,
           median(intensity) OVER () AS typical_intensity,
           abs(intensity - typical_intensity) <= 0.05 * abs(typical_intensity) AS near_typical
    FROM municipal_panel WHERE producao_t > 0 AND emissao_t IS NOT NULL
)
SELECT *, avg(near_typical::INT) OVER () * 100 AS near_typical_pct
FROM ratios
