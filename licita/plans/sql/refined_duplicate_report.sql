SELECT id,
       count(*) AS copies,
       count(DISTINCT row(id, entidade, municipio, uf, descricao, valor, modalidade, status, linkOrigem,
                          data_publicacao)) AS versions
FROM refined_notices
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) >= 2
