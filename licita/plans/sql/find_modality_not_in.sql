SELECT _id, modalidadeId
FROM notice_store
WHERE modalidadeId IS NULL OR modalidadeId NOT IN (6, 8)
