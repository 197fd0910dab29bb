SELECT _id,
       numeroControlePNCP AS id,
       orgaoEntidade.razaoSocial AS entidade,
       unidadeOrgao.municipioNome AS municipio,
       unidadeOrgao.ufSigla AS uf,
       objetoCompra AS descricao,
       valorTotalEstimado AS valor,
       modalidadeNome AS modalidade,
       situacaoCompraNome AS status,
       linkSistemaOrigem AS linkOrigem,
       left(dataPublicacaoPncp, 10) AS data_publicacao
FROM notice_store
