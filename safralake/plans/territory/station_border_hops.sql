-- uses: bordering_codes, study_outlines, station_year_locations
WITH RECURSIVE reached(codigo_ibge, ano, hops, source_codigo_ibge) USING KEY (codigo_ibge, ano) AS (
    SELECT DISTINCT codigo_ibge, ano, 0, codigo_ibge
    FROM station_year_locations WHERE qualidade_geografica = 'ok'
    UNION ALL
    SELECT there, front.ano, min(front.hops) + 1, min(front.source_codigo_ibge)
    FROM reached AS front
    JOIN bordering_codes ON here = front.codigo_ibge
    JOIN study_outlines ON cd_mun = there
    ANTI JOIN recurring.reached AS known ON known.codigo_ibge = there AND known.ano = front.ano
    GROUP BY there, front.ano
)
SELECT *
FROM (SELECT cd_mun AS codigo_ibge, unnest(range(2019, 2025))::INT AS ano FROM study_outlines)
LEFT JOIN reached USING (codigo_ibge, ano)
