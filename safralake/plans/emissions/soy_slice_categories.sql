-- uses: full_soy_slice
SELECT column_name, value, count(*) AS row_count,
       CASE column_name
           WHEN 'gas' THEN value IS NOT NULL
           WHEN 'categoria_emissora' THEN value = 'Solos manejados'
           WHEN 'sub_categoria_emissora' THEN value = 'Resíduos agrícolas'
           WHEN 'recorte' THEN value LIKE 'Diretas%' OR value LIKE 'Indiretas%'
           ELSE value IN ('DF', 'GO', 'MS', 'MT', 'PR', 'RS', 'SC') END IS TRUE AS expected
FROM full_soy_slice UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (gas, categoria_emissora, sub_categoria_emissora, recorte, estado))
GROUP BY column_name, value
