WITH plain AS (
    SELECT DISTINCT uf, estado, cultura,
           replace(replace(trim(COLUMNS('^(taxa|emissao|area)_.*'), E' \t'), '.', ''), ',', '.')
    FROM state_emissions
    WHERE cultura = 'Soja' AND uf IN ('DF', 'GO', 'MS', 'MT', 'PR', 'RS', 'SC')
)
SELECT uf, trim(estado, E' \t') AS estado,
       if(uf IN ('PR', 'RS', 'SC'), 'Sul', 'Centro-Oeste') AS regiao, cultura,
       try_cast(COLUMNS('^taxa_.*') AS DECIMAL(8, 2)),
       try_cast(COLUMNS('^emissao_.*') AS DECIMAL(16, 2)),
       try_cast(area_conversao AS DECIMAL(14, 2)) AS area_conversao
FROM plain
