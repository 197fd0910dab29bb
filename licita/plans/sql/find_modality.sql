SELECT _id, numeroControlePNCP FROM notice_store WHERE modalidadeId = 6
