-- uses: station_year_locations, study_outlines
SELECT ano, count(DISTINCT codigo_wmo) AS stations, count(*) - count(codigo_ibge) AS unmatched,
       count(*) FILTER (qualidade_geografica = 'uf_divergente') AS state_mismatches,
       count(DISTINCT codigo_ibge) AS municipalities_reached,
       municipalities_reached / (SELECT nullif(count(*), 0) FROM study_outlines) * 100
           AS coverage_pct
FROM station_year_locations
GROUP BY ano
