SELECT _id, objetoCompra
FROM notice_store
WHERE regexp_matches(objetoCompra, '^\s*Aquisição de')
