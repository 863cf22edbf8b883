-- uses: municipality_dimension
SELECT names.municipio, estado,
       CASE count(codigo_ibge) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END
           AS status,
       if(count(codigo_ibge) = 1, min(codigo_ibge), NULL) AS codigo_ibge, row_count
FROM (SELECT municipio, estado, count(*) AS row_count FROM emission_inventory GROUP BY ALL) AS names
LEFT JOIN municipality_dimension AS places
       ON uf = estado
      AND nullif(regexp_extract_all(lower(strip_accents(names.municipio)), '[a-z0-9]+'), [])
          = regexp_extract_all(lower(strip_accents(places.municipio)), '[a-z0-9]+')
GROUP BY names.municipio, estado, row_count
