SELECT DISTINCT *
FROM land_cover
WHERE ano BETWEEN 2019 AND 2024 AND uf IN ('DF', 'GO', 'MS', 'MT', 'PR', 'RS', 'SC')
