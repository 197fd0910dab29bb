SELECT _id, numeroControlePNCP FROM notice_store WHERE linkSistemaOrigem IS NULL
