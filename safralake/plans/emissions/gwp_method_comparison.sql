-- uses: soy_emission_years
WITH totals AS (
    SELECT metodologia, coalesce(sum(tonnes), 0) AS emissao_t
    FROM (VALUES ('AR2'), ('AR4'), ('AR5'), ('AR6')) AS methods(metodologia)
    LEFT JOIN soy_emission_years ON fonte_metodologia = metodologia AND contains(gas, 'GWP')
    GROUP BY ALL
)
SELECT *,
       (emissao_t / (SELECT nullif(emissao_t, 0) FROM totals WHERE metodologia = 'AR6') - 1) * 100
              AS gap_to_ar6_pct
FROM totals
