WITH facts AS (
  SELECT contract_id, period, issuer_category, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, central_code, cooperative_code, agency_code, borrower_doc, avg_ticket, interest_amount, insurance_rate, contract_count, crop, purpose, program, state, notes, loaded_at
  FROM credit_contracts
),
bfacts AS (
  SELECT nullif(regexp_replace(borrower_doc, '[^0-9]', '', 'g'), '') AS borrower, period, amount FROM facts
),
sparse AS (
  SELECT borrower AS k, CAST(date_trunc('month', period) AS DATE) AS month,
         CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total
  FROM bfacts
  WHERE borrower IS NOT NULL AND period IS NOT NULL
  GROUP BY 1, 2
),
bounds AS (SELECT min(month) AS lo, max(month) AS hi FROM sparse),
cal AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM bounds
),
keys AS (SELECT DISTINCT k FROM sparse),
dense AS (
  SELECT keys.k, cal.month, coalesce(s.total, 0.0) AS total
  FROM keys CROSS JOIN cal
  LEFT JOIN sparse s ON s.k = keys.k AND s.month = cal.month
),
bfeats AS (
  SELECT k, month, total,
    lag(total, 1) OVER w AS lag_1,
    CASE WHEN count(total) OVER f_1_3 = 3 THEN avg(total) OVER f_1_3 END AS mean_1_3,
    CAST(CASE WHEN row_number() OVER w >= 12 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_1_12, 0) END AS BIGINT) AS frequency_1_12,
    CAST(CASE WHEN row_number() OVER w >= 13 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_1_12, 0) END AS BIGINT) AS active_1_12
  FROM dense
  WINDOW w AS (PARTITION BY k ORDER BY month),
    f_1_3 AS (PARTITION BY k ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    f_1_12 AS (PARTITION BY k ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT k AS borrower, month, total, lag_1, mean_1_3, frequency_1_12, active_1_12 FROM bfeats
