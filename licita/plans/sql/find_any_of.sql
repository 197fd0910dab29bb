SELECT _id, unidadeOrgao.ufSigla AS uf, valorTotalEstimado
FROM notice_store
WHERE coalesce(unidadeOrgao.ufSigla IN ('PE', 'BA'), false)
   OR coalesce(valorTotalEstimado > 1000000, false)
