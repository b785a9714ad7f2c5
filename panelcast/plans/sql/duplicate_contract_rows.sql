SELECT count(*) AS rows, count(DISTINCT contract_id) AS contracts,
  count(*) - count(DISTINCT contract_id) AS extra_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_contracts)) AS exact_repeats
FROM credit_contracts
