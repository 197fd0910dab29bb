SELECT _id, situacaoCompraNome
FROM notice_store
WHERE situacaoCompraNome IS DISTINCT FROM 'Divulgada no PNCP'
