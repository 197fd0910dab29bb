SELECT _id, numeroControlePNCP FROM notice_store WHERE modoDisputaId = 1
