-- uses: soy_emission_years
WITH totals AS (
    SELECT dimension, label, coalesce(ano::VARCHAR, 'total') AS period,
           coalesce(sum(tonnes), 0) AS emissao_t
    FROM soy_emission_years UNPIVOT (label FOR dimension IN (estado, bioma, recorte))
    WHERE gas = 'CO2e (t) GWP-AR6'
    GROUP BY dimension, label, ROLLUP (ano)
)
SELECT *, emissao_t / nullif(sum(emissao_t) OVER (PARTITION BY dimension, period), 0) * 100
              AS share_pct
FROM totals
