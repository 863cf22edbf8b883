WITH bins AS (
    SELECT regiao, measure, floor(value / 5)::BIGINT * 5 AS bin_start, count(*) AS row_count
    FROM weather_daily UNPIVOT (value FOR measure IN
                                (precipitacao_total_mm, temperatura_media_c, umidade_media_pct))
    WHERE regiao IS NOT NULL GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY regiao, measure) * 100 AS share_pct
FROM bins
