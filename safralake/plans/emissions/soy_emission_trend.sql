-- uses: soy_emission_years
WITH totals AS (
    SELECT years.ano::INT AS ano, coalesce(sum(tonnes), 0) AS emissao_t
    FROM range(2019, 2025) AS years(ano)
    LEFT JOIN soy_emission_years AS soy ON soy.ano = years.ano AND gas = 'CO2e (t) GWP-AR6'
    GROUP BY ALL
)
SELECT *, (emissao_t / nullif(lag(emissao_t) OVER (ORDER BY ano), 0) - 1) * 100 AS yoy_pct,
       (emissao_t / nullif(first_value(emissao_t) OVER (ORDER BY ano), 0) - 1) * 100
           AS since_2019_pct
FROM totals
