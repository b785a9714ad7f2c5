SELECT count(*) AS rows, count(*) FILTER (WHERE period BETWEEN DATE '2020-01-01' AND DATE '2020-12-31') AS removed,
  CAST(count(*) FILTER (WHERE period BETWEEN DATE '2020-01-01' AND DATE '2020-12-31') AS DOUBLE) / nullif(count(*), 0) AS share
FROM credit_contracts
