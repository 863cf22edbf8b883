-- uses: crop_fact
SELECT * EXCLUDE (lower, measured),
       CASE WHEN carbono_solo_t_ha IS NULL THEN 'sem_dado'
            WHEN 3 * lower >= 2 * measured THEN 'alto'
            WHEN 3 * lower >= measured THEN 'medio' ELSE 'baixo' END AS classe_solo
FROM (SELECT *, rank() OVER (PARTITION BY ano ORDER BY carbono_solo_t_ha NULLS LAST) - 1 AS lower,
             count(carbono_solo_t_ha) OVER (PARTITION BY ano) AS measured
      FROM crop_fact)
