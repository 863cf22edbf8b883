-- uses: bordering_codes, crop_fact
WITH RECURSIVE members AS (
    SELECT codigo_ibge, ano, quantidade_produzida_t AS tonnes
    FROM crop_fact QUALIFY tonnes >= median(tonnes) OVER (PARTITION BY ano)
), reachable(codigo_ibge, ano, other) AS (
    SELECT codigo_ibge, ano, codigo_ibge FROM members
    UNION
    SELECT reachable.codigo_ibge, reachable.ano, members.codigo_ibge
    FROM reachable
    JOIN bordering_codes ON try_cast(here AS INT) = other
    JOIN members ON members.codigo_ibge = try_cast(there AS INT) AND members.ano = reachable.ano
)
SELECT reachable.codigo_ibge, reachable.ano, min(other) AS belt_id, count(*) AS belt_size,
       sum(tonnes) AS belt_producao_t
FROM reachable JOIN members ON members.codigo_ibge = other AND members.ano = reachable.ano
GROUP BY ALL
