-- uses: study_cover
WITH areas AS (
    SELECT codigo_ibge::INT AS codigo_ibge, ano,
           coalesce(sum(area_ha) FILTER (classe = 'Agricultura'), 0) AS area_agricultura_ha,
           coalesce(sum(area_ha) FILTER (subclasse = 'Soja'), 0) AS area_soja_mapbiomas_ha,
           coalesce(sum(area_ha) FILTER (classe = 'Cobertura natural'), 0)
               AS area_cobertura_natural_ha,
           coalesce(sum(area_ha) FILTER (classe = 'Pastagem'), 0) AS area_pastagem_ha,
           max(area_ibge_ha) FILTER (area_ibge_ha > 0) AS whole,
           string_agg(DISTINCT bioma, ', ' ORDER BY bioma) FILTER (area_ha > 0) AS biomes,
           count(DISTINCT bioma) FILTER (area_ha > 0) AS biome_count
    FROM study_cover WHERE codigo_ibge SIMILAR TO '\d{7}' GROUP BY ALL
)
SELECT * EXCLUDE (whole, biomes, biome_count),
       area_agricultura_ha / whole * 100 AS pct_agricultura,
       area_soja_mapbiomas_ha / whole * 100 AS pct_soja_mapbiomas,
       area_cobertura_natural_ha / whole * 100 AS pct_cobertura_natural,
       area_pastagem_ha / whole * 100 AS pct_pastagem,
       biomes AS biomas_presentes, biome_count::INT AS quantidade_biomas
FROM areas
