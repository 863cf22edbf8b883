SELECT DISTINCT ON (cd_mun) *
FROM municipal_boundaries
WHERE sigla_uf IN ('DF', 'GO', 'MS', 'MT', 'PR', 'RS', 'SC')
