WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY numeroControlePNCP ORDER BY _id) AS rn FROM notice_store
  ) WHERE rn = 1
)
SELECT orgaoEntidade.cnpj AS cnpj,
       unidadeOrgao.ufSigla AS uf,
       count(*) AS notices,
       count(valorTotalEstimado) AS with_estimate,
       sum(valorTotalEstimado) AS estimated_total,
       sum(valorTotalHomologado) AS homologated_total
FROM first
GROUP BY ALL
