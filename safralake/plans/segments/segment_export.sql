-- uses: crop_layers, soil_change_classes
SELECT segmentation, nullif(value, '') AS segment, count(*) AS row_count
FROM (SELECT 'territorial' AS segmentation, uf AS value FROM crop_layers
      UNION ALL SELECT 'bioma', bioma
                FROM crop_layers
                LEFT JOIN (SELECT DISTINCT * FROM municipal_register) USING (codigo_ibge)
      UNION ALL SELECT 'agropecuaria', cultura FROM crop_layers
      UNION ALL SELECT 'solo', classe FROM soil_change_classes
      UNION ALL SELECT 'cobertura_terra', classe FROM land_cover
      UNION ALL SELECT 'clima', year(data)::VARCHAR FROM weather_daily
      UNION ALL SELECT 'emissoes', setor_de_emissao FROM emission_inventory)
GROUP BY ALL
