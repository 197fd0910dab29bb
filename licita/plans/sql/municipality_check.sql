WITH docs AS (
  SELECT _id, unidadeOrgao.codigoIbge AS codigoIbge, unidadeOrgao.ufSigla AS ufSigla,
         unidadeOrgao.municipioNome AS municipioNome
  FROM notice_store
  WHERE unidadeOrgao.codigoIbge IS NOT NULL
),
joined AS (
  SELECT d.*, m.uf_sigla, m.municipio_nome, m.codigo_ibge IS NOT NULL AS known
  FROM docs d LEFT JOIN municipalities m ON d.codigoIbge = m.codigo_ibge
)
SELECT _id, codigoIbge, 'unknown_code' AS problem FROM joined WHERE NOT known
UNION ALL
SELECT _id, codigoIbge, 'state_mismatch' FROM joined
WHERE known AND NOT coalesce(ufSigla = uf_sigla, false)
UNION ALL
SELECT _id, codigoIbge, 'name_mismatch' FROM joined
WHERE known AND NOT coalesce(lower(trim(nfc_normalize(municipioNome))) = lower(trim(nfc_normalize(municipio_nome))), false)
