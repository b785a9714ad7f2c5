WITH facts AS (
  SELECT contract_id, period, issuer_category, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, central_code, cooperative_code, agency_code, borrower_doc, avg_ticket, interest_amount, insurance_rate, contract_count, crop, purpose, program, state, notes, loaded_at
  FROM credit_contracts
)
SELECT issuer_category, count(amount) AS rows, quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.9) AS p90
FROM facts WHERE amount IS NOT NULL GROUP BY issuer_category
