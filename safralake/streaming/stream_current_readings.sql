-- uses: typed_hourly_rows
SELECT *
FROM typed_hourly_rows
WHERE hora IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY codigo_wmo, data, hora
    ORDER BY recebido_em DESC, arquivo DESC, precipitacao_mm DESC NULLS LAST,
             temperatura_c DESC NULLS LAST, umidade_pct DESC NULLS LAST,
             vento_ms DESC NULLS LAST) = 1
