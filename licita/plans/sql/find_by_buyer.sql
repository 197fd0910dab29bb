WITH top AS (
  SELECT orgaoEntidade.cnpj AS cnpj, count(*) AS n
  FROM notice_store
  WHERE orgaoEntidade.cnpj IS NOT NULL
  GROUP BY 1
  ORDER BY n DESC, cnpj ASC
  LIMIT 1
)
SELECT s._id, s.numeroControlePNCP
FROM notice_store s JOIN top ON s.orgaoEntidade.cnpj = top.cnpj
