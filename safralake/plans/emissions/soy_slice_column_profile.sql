-- uses: soy_emission_slice
SELECT column_name, count(DISTINCT value) AS distinct_values, count(*) - count(value) AS null_count,
       count(DISTINCT [value]) = 1 AS is_constant,
       if(is_constant, min(value), NULL) AS constant_value
FROM soy_emission_slice UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[^y]')))
GROUP BY column_name
