SELECT m.codigo_ibge, s._id
FROM notice_store s
JOIN (SELECT DISTINCT codigo_ibge FROM municipalities WHERE uf_sigla = 'PE') m
  ON s.unidadeOrgao.codigoIbge = m.codigo_ibge
