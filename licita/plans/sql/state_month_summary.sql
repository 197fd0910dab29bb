SELECT uf,
       CASE WHEN regexp_full_match(data_publicacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_cast(data_publicacao AS DATE) IS NOT NULL
            THEN data_publicacao[1:7] END AS month,
       count(*) AS notices,
       sum(valor) AS estimated_total
FROM (SELECT * FROM refined_notices WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id DESC) = 1)
GROUP BY ALL
