SELECT contract_id, loaded_at, period, CAST(month(period) AS INTEGER) AS month_number, CAST(year(period) AS INTEGER) AS year FROM credit_contracts
