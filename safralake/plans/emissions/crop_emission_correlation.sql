-- uses: crop_emission_years
WITH series AS (
    SELECT *, tonnes - lag(tonnes) OVER (PARTITION BY cultura ORDER BY ano) AS change
    FROM crop_emission_years
)
SELECT a.cultura AS cultura_a, b.cultura AS cultura_b,
       nullif(corr(a.tonnes, b.tonnes), 'NaN') AS r_levels,
       nullif(corr(a.change, b.change), 'NaN') AS r_changes
FROM series AS a JOIN series AS b USING (ano)
GROUP BY ALL
