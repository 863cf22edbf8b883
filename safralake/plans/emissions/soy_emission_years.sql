-- uses: soy_emission_slice
SELECT * EXCLUDE (year_column), year_column[2:]::INT AS ano
FROM soy_emission_slice UNPIVOT INCLUDE NULLS (tonnes FOR year_column IN (COLUMNS('^y\d+')))
