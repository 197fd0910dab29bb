SELECT _id, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT _id,
         row_number() OVER (ORDER BY dataPublicacaoPncp ASC NULLS LAST, numeroControlePNCP, _id) AS rank
  FROM notice_store
  WHERE unidadeOrgao.ufSigla = 'PE' AND modalidadeId = 6
)
WHERE rank BETWEEN 101 AND 150
