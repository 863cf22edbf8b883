SELECT column_name, row_count, row_count - filled AS missing,
       missing / nullif(row_count, 0) * 100 AS missing_pct,
       row_number() OVER (ORDER BY filled, column_name)::INT AS position
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM weather_daily)
     UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
