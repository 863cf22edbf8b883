-- uses: study_cover
WITH areas AS (
    SELECT uf, ano, classe, coalesce(sum(area_ha), 0) AS area_ha
    FROM study_cover WHERE classe IS NOT NULL GROUP BY ALL
)
SELECT this.*,
       this.area_ha / nullif(sum(this.area_ha) OVER (PARTITION BY this.uf, this.ano), 0) * 100
           AS share_pct,
       this.area_ha - previous.area_ha AS change_ha
FROM areas AS this
LEFT JOIN areas AS previous
       ON (previous.uf, previous.classe, previous.ano + 1) = (this.uf, this.classe, this.ano)
