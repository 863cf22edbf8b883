-- uses: report_fields
SELECT arquivo, linha, trim(line, E' \t\r') AS texto, contains(line, 'Variável -') AS opens_block,
       count(*) OVER (PARTITION BY arquivo) AS file_lines
FROM report_fields
QUALIFY regexp_matches(
    line,
    'Variável -|Área plantada|Área colhida|Quantidade produzida|Rendimento médio|Valor da produção')
