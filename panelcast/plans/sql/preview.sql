SELECT * FROM credit_contracts ORDER BY contract_id, loaded_at LIMIT 3
