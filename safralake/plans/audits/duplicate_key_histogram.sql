SELECT check_name, copies, count(*) AS key_count, count(*) * (copies - 1) AS surplus_rows
FROM (SELECT 'daily_row' AS check_name, copies
      FROM (SELECT *, count(*) AS copies FROM weather_daily GROUP BY ALL)
      UNION ALL SELECT 'daily_key', count(*) FROM weather_daily GROUP BY codigo_wmo, data
      UNION ALL SELECT 'hourly_key', count(*)
                FROM weather_hourly GROUP BY codigo_wmo, data, hora_utc
      UNION ALL SELECT 'inventory_row', copies
                FROM (SELECT *, count(*) AS copies FROM emission_inventory GROUP BY ALL)
      UNION ALL SELECT 'soil_key', count(*) FROM soil_carbon GROUP BY cd_mun)
GROUP BY check_name, copies
