SELECT _id, numeroControlePNCP FROM notice_store WHERE unidadeOrgao.ufSigla = 'PE'
