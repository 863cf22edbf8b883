-- uses: station_values
WITH neighbours AS (
    SELECT t.codigo_wmo, ano, variavel, s.valor,
           2 * 6371 * asin(sqrt(sin(radians(s.latitude - t.latitude) / 2) ^ 2
                                + cos(radians(t.latitude)) * cos(radians(s.latitude))
                                  * sin(radians(s.longitude - t.longitude) / 2) ^ 2)) AS km
    FROM station_values AS t JOIN station_values AS s USING (ano, variavel)
    WHERE s.codigo_wmo <> t.codigo_wmo AND km <= 300
    WINDOW nearest AS (PARTITION BY t.codigo_wmo, ano, variavel ORDER BY km, s.codigo_wmo)
    QUALIFY row_number() OVER nearest <= if(min(km) OVER nearest = 0, 1, 5)
), estimates AS (
    SELECT codigo_wmo, ano, variavel,
           if(min(km) = 0, min(valor), sum(valor / km ^ 2) / sum(1 / km ^ 2)) AS estimate
    FROM neighbours GROUP BY ALL
)
SELECT ano, variavel, count(*) AS stations, count(estimate) AS estimated,
       avg(abs(estimate - valor)) AS mae, sqrt(avg((estimate - valor) ^ 2)) AS rmse
FROM station_values LEFT JOIN estimates USING (codigo_wmo, ano, variavel)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
