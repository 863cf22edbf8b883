-- uses: crop_emission_years
SELECT ano::INT AS ano,
       sum(tonnes) FILTER (cultura = 'Algodão') AS algodao,
       sum(tonnes) FILTER (cultura = 'Arroz') AS arroz,
       sum(tonnes) FILTER (cultura = 'Cana-de-açúcar') AS cana_de_acucar,
       sum(tonnes) FILTER (cultura = 'Feijão') AS feijao,
       sum(tonnes) FILTER (cultura = 'Mandioca') AS mandioca,
       sum(tonnes) FILTER (cultura = 'Milho') AS milho,
       sum(tonnes) FILTER (cultura = 'Soja') AS soja,
       sum(tonnes) FILTER (cultura = 'Trigo') AS trigo,
       sum(tonnes) FILTER (cultura = 'Outras culturas') AS outras_culturas
FROM range(1970, 2025) AS years(ano) LEFT JOIN crop_emission_years USING (ano)
GROUP BY ALL
