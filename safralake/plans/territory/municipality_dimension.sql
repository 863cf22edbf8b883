-- uses: named_places
SELECT code::INT AS codigo_ibge, municipio, uf,
       if(uf IN ('PR', 'RS', 'SC'), 'Sul', 'Centro-Oeste') AS regiao,
       max(area_ha) OVER (PARTITION BY code) / 100 AS area_km2, latitude, longitude, bioma
FROM named_places LEFT JOIN municipal_register ON code = municipal_register.codigo_ibge
WHERE priority IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY priority, municipio, uf) = 1
