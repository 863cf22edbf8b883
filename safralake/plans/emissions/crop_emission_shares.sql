-- uses: crop_emission_years
SELECT cultura, sum(tonnes) AS emissao_t,
       sum(tonnes) / nullif(sum(sum(tonnes)) OVER (), 0) * 100 AS share_pct,
       row_number() OVER (ORDER BY sum(tonnes) DESC, cultura)::INT AS position
FROM crop_emission_years
WHERE ano >= 2019
GROUP BY cultura
