-- uses: station_year_locations, station_year_climate
SELECT *
FROM (SELECT DISTINCT codigo_ibge, municipio, uf, codigo_wmo, ano
      FROM station_year_locations WHERE qualidade_geografica = 'ok')
JOIN station_year_climate USING (codigo_wmo, ano)
