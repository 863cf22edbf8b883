-- One row per inventory row and year.
SELECT * EXCLUDE (year_column), year_column[2:]::INT AS ano,
       if(bare SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', bare::DOUBLE, NULL) AS tonnes
FROM (SELECT *, trim(cell, E' \t\r\n') AS bare
      FROM emission_inventory UNPIVOT INCLUDE NULLS (cell FOR year_column IN (COLUMNS('^y\d+'))))
