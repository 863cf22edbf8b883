-- uses: soy_emission_years
SELECT row_number() OVER (ORDER BY coalesce(sum(tonnes), 0) DESC, municipio, estado)::INT
           AS position,
       municipio, estado, municipio || ' (' || estado || ')' AS label,
       coalesce(sum(tonnes), 0) AS emissao_t
FROM soy_emission_years
WHERE gas = 'CO2e (t) GWP-AR6' AND municipio IS NOT NULL AND estado IS NOT NULL
GROUP BY municipio, estado
QUALIFY position <= 15
