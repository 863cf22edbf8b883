-- uses: station_year_positions, positions_on_map
SELECT *, if(uf = uf_ibge, 'ok', 'uf_divergente') AS qualidade_geografica
FROM station_year_positions LEFT JOIN positions_on_map USING (latitude, longitude)
