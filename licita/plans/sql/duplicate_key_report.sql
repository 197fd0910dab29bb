SELECT numeroControlePNCP AS key,
       count(*) AS copies,
       min(_id) AS first_id,
       count(DISTINCT row(numeroControlePNCP, anoCompra, sequencialCompra, orgaoEntidade, unidadeOrgao,
                          objetoCompra, informacaoComplementar, valorTotalEstimado, valorTotalHomologado,
                          modalidadeId, modalidadeNome, modoDisputaId, modoDisputaNome, situacaoCompraId,
                          situacaoCompraNome, srp, linkSistemaOrigem, dataPublicacaoPncp,
                          dataAberturaProposta, dataEncerramentoProposta, dataAtualizacao)) AS versions
FROM notice_store
GROUP BY numeroControlePNCP
HAVING count(*) >= 2
