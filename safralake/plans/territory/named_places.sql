-- uses: crop_layers, soil_layers
-- The code, name and state in every source's rows of the study states.
SELECT *
FROM (SELECT 1 AS priority, 'boundaries' AS source, cd_mun AS code, nm_mun AS municipio,
             sigla_uf AS uf, NULL::DOUBLE AS area_ha
      FROM municipal_boundaries
      UNION SELECT 2, 'cover', codigo_ibge, municipio, uf, area_ibge_ha FROM land_cover
      UNION SELECT 3, 'crops', codigo_ibge, municipio, uf, NULL FROM crop_layers
      UNION SELECT NULL, 'soil', codigo_ibge, municipio, uf, NULL FROM soil_layers)
WHERE uf IN ('DF', 'GO', 'MS', 'MT', 'PR', 'RS', 'SC') AND code SIMILAR TO '\d{7}'
