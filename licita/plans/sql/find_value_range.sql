SELECT _id, valorTotalEstimado
FROM notice_store
WHERE valorTotalEstimado >= 100000 AND valorTotalEstimado < 1000000
