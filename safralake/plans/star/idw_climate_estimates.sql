-- uses: municipality_dimension, station_values
WITH neighbours AS (
    SELECT codigo_ibge, ano, variavel, valor,
           2 * 6371 * asin(sqrt(sin(radians(s.latitude - t.latitude) / 2) ^ 2
                                + cos(radians(t.latitude)) * cos(radians(s.latitude))
                                  * sin(radians(s.longitude - t.longitude) / 2) ^ 2)) AS km
    FROM municipality_dimension AS t, station_values AS s
    WHERE km <= 300
    WINDOW nearest AS (PARTITION BY codigo_ibge, ano, variavel ORDER BY km, codigo_wmo)
    QUALIFY row_number() OVER nearest <= if(min(km) OVER nearest = 0, 1, 5)
), wanted AS (
    SELECT codigo_ibge, ano::INT AS ano,
           unnest(['precipitacao', 'temperatura', 'umidade']) AS variavel
    FROM municipality_dimension, range(2019, 2025) AS years(ano)
)
SELECT codigo_ibge, ano, variavel,
       if(min(km) = 0, min(valor), sum(valor / km ^ 2) / sum(1 / km ^ 2)) AS valor,
       count(km)::INT AS stations, min(km) AS nearest_km
FROM wanted LEFT JOIN neighbours USING (codigo_ibge, ano, variavel)
GROUP BY ALL
