WITH facts AS (
  SELECT contract_id, period, issuer_category, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, central_code, cooperative_code, agency_code, borrower_doc, avg_ticket, interest_amount, insurance_rate, contract_count, crop, purpose, program, state, notes, loaded_at
  FROM credit_contracts
),
sparse AS (
  SELECT issuer_category AS k, CAST(date_trunc('month', period) AS DATE) AS month,
         CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total
  FROM facts
  WHERE issuer_category IS NOT NULL AND period IS NOT NULL
  GROUP BY 1, 2
)
SELECT k AS issuer_category, month, total FROM sparse
