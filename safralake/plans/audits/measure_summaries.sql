-- uses: crop_layers, soil_layers, soil_change_classes
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS minimum, quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95,
       quantile_cont(value, 0.99) AS p99, max(value) AS maximum
FROM (SELECT aproveitamento_area_pct, rendimento_medio_kg_ha FROM crop_layers
      UNION ALL BY NAME SELECT carbono_solo_t_ha FROM soil_layers
      UNION ALL BY NAME SELECT variacao_t_ha, variacao_pct FROM soil_change_classes
      UNION ALL BY NAME SELECT precipitacao_total_mm FROM weather_daily
      UNION ALL BY NAME SELECT NULL AS precipitacao_total_mm)
     UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
GROUP BY measure
