-- uses: inventory_cells
WITH yearly AS (
    SELECT municipio, estado, ano, sum(tonnes ORDER BY tonnes) AS tonnes
    FROM inventory_cells
    WHERE fonte = 'ar6' AND gas = 'CO2e (t) GWP-AR6' AND produto_ou_sistema = 'Soja'
      AND municipio IS NOT NULL AND estado IS NOT NULL
    GROUP BY ALL
)
SELECT municipio, estado, count(tonnes)::INT AS years, avg(tonnes) AS mean_t,
       nullif(regr_slope(tonnes, ano), 'NaN') AS slope_t_per_year,
       nullif(corr(tonnes, ano), 'NaN') AS r
FROM yearly
GROUP BY ALL
