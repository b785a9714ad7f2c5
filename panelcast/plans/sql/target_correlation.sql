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
feats AS (
  SELECT k, month, total,
    sin(2 * pi() * month(month) / 12) AS sin_month,
    cos(2 * pi() * month(month) / 12) AS cos_month,
    lag(total, 1) OVER w AS lag_1,
    lag(total, 12) OVER w AS lag_12,
    CASE WHEN count(total) OVER f_1_3 = 3 THEN avg(total) OVER f_1_3 END AS mean_1_3,
    CASE WHEN count(total) OVER f_1_3 = 3 THEN stddev_samp(total) OVER f_1_3 END AS volatility_1_3,
    (CASE WHEN count(total) OVER f_1_3 = 3 THEN avg(total) OVER f_1_3 END) / nullif(lag(total, 1) OVER w + 0.01, 0) AS ratio_1_3,
    (CASE WHEN count(total) OVER f_1_3 = 3 THEN stddev_samp(total) OVER f_1_3 END) / nullif((CASE WHEN count(total) OVER f_1_3 = 3 THEN avg(total) OVER f_1_3 END) + 0.01, 0) AS variation_1_3,
    CAST(CASE WHEN row_number() OVER w >= 3 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_1_3, 0) END AS BIGINT) AS frequency_1_3,
    CAST(CASE WHEN row_number() OVER w >= 4 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_1_3, 0) END AS BIGINT) AS active_1_3,
    CASE WHEN count(total) OVER f_1_6 = 6 THEN avg(total) OVER f_1_6 END AS mean_1_6,
    CASE WHEN count(total) OVER f_1_6 = 6 THEN stddev_samp(total) OVER f_1_6 END AS volatility_1_6,
    (CASE WHEN count(total) OVER f_1_6 = 6 THEN avg(total) OVER f_1_6 END) / nullif(lag(total, 1) OVER w + 0.01, 0) AS ratio_1_6,
    (CASE WHEN count(total) OVER f_1_6 = 6 THEN stddev_samp(total) OVER f_1_6 END) / nullif((CASE WHEN count(total) OVER f_1_6 = 6 THEN avg(total) OVER f_1_6 END) + 0.01, 0) AS variation_1_6,
    CAST(CASE WHEN row_number() OVER w >= 6 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_1_6, 0) END AS BIGINT) AS frequency_1_6,
    CAST(CASE WHEN row_number() OVER w >= 7 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_1_6, 0) END AS BIGINT) AS active_1_6,
    CASE WHEN count(total) OVER f_1_12 = 12 THEN avg(total) OVER f_1_12 END AS mean_1_12,
    CASE WHEN count(total) OVER f_1_12 = 12 THEN stddev_samp(total) OVER f_1_12 END AS volatility_1_12,
    (CASE WHEN count(total) OVER f_1_12 = 12 THEN avg(total) OVER f_1_12 END) / nullif(lag(total, 1) OVER w + 0.01, 0) AS ratio_1_12,
    (CASE WHEN count(total) OVER f_1_12 = 12 THEN stddev_samp(total) OVER f_1_12 END) / nullif((CASE WHEN count(total) OVER f_1_12 = 12 THEN avg(total) OVER f_1_12 END) + 0.01, 0) AS variation_1_12,
    CAST(CASE WHEN row_number() OVER w >= 12 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_1_12, 0) END AS BIGINT) AS frequency_1_12,
    CAST(CASE WHEN row_number() OVER w >= 13 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_1_12, 0) END AS BIGINT) AS active_1_12,
    CASE WHEN count(total) OVER f_12_3 = 3 THEN avg(total) OVER f_12_3 END AS mean_12_3,
    CASE WHEN count(total) OVER f_12_3 = 3 THEN stddev_samp(total) OVER f_12_3 END AS volatility_12_3,
    (CASE WHEN count(total) OVER f_12_3 = 3 THEN avg(total) OVER f_12_3 END) / nullif(lag(total, 12) OVER w + 0.01, 0) AS ratio_12_3,
    (CASE WHEN count(total) OVER f_12_3 = 3 THEN stddev_samp(total) OVER f_12_3 END) / nullif((CASE WHEN count(total) OVER f_12_3 = 3 THEN avg(total) OVER f_12_3 END) + 0.01, 0) AS variation_12_3,
    CAST(CASE WHEN row_number() OVER w >= 3 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_12_3, 0) END AS BIGINT) AS frequency_12_3,
    CAST(CASE WHEN row_number() OVER w >= 15 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_12_3, 0) END AS BIGINT) AS active_12_3,
    CASE WHEN count(total) OVER f_12_6 = 6 THEN avg(total) OVER f_12_6 END AS mean_12_6,
    CASE WHEN count(total) OVER f_12_6 = 6 THEN stddev_samp(total) OVER f_12_6 END AS volatility_12_6,
    (CASE WHEN count(total) OVER f_12_6 = 6 THEN avg(total) OVER f_12_6 END) / nullif(lag(total, 12) OVER w + 0.01, 0) AS ratio_12_6,
    (CASE WHEN count(total) OVER f_12_6 = 6 THEN stddev_samp(total) OVER f_12_6 END) / nullif((CASE WHEN count(total) OVER f_12_6 = 6 THEN avg(total) OVER f_12_6 END) + 0.01, 0) AS variation_12_6,
    CAST(CASE WHEN row_number() OVER w >= 6 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_12_6, 0) END AS BIGINT) AS frequency_12_6,
    CAST(CASE WHEN row_number() OVER w >= 18 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_12_6, 0) END AS BIGINT) AS active_12_6,
    CASE WHEN count(total) OVER f_12_12 = 12 THEN avg(total) OVER f_12_12 END AS mean_12_12,
    CASE WHEN count(total) OVER f_12_12 = 12 THEN stddev_samp(total) OVER f_12_12 END AS volatility_12_12,
    (CASE WHEN count(total) OVER f_12_12 = 12 THEN avg(total) OVER f_12_12 END) / nullif(lag(total, 12) OVER w + 0.01, 0) AS ratio_12_12,
    (CASE WHEN count(total) OVER f_12_12 = 12 THEN stddev_samp(total) OVER f_12_12 END) / nullif((CASE WHEN count(total) OVER f_12_12 = 12 THEN avg(total) OVER f_12_12 END) + 0.01, 0) AS variation_12_12,
    CAST(CASE WHEN row_number() OVER w >= 12 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_12_12, 0) END AS BIGINT) AS frequency_12_12,
    CAST(CASE WHEN row_number() OVER w >= 24 THEN coalesce(sum(CASE WHEN total > 0 THEN 1 ELSE 0 END) OVER f_12_12, 0) END AS BIGINT) AS active_12_12
  FROM dense
  WINDOW w AS (PARTITION BY k ORDER BY month),
    f_1_3 AS (PARTITION BY k ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    f_1_6 AS (PARTITION BY k ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    f_1_12 AS (PARTITION BY k ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
    f_12_3 AS (PARTITION BY k ORDER BY month ROWS BETWEEN 14 PRECEDING AND 12 PRECEDING),
    f_12_6 AS (PARTITION BY k ORDER BY month ROWS BETWEEN 17 PRECEDING AND 12 PRECEDING),
    f_12_12 AS (PARTITION BY k ORDER BY month ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING)
),
attached AS (
  SELECT f.contract_id, CAST(date_trunc('month', f.period) AS DATE) AS period, f.issuer_category, f.amount, f.central_code, f.cooperative_code, f.agency_code, f.borrower_doc, f.avg_ticket, f.interest_amount, f.insurance_rate, f.contract_count, f.crop, f.purpose, f.program, f.state, f.notes, f.loaded_at,
    ft.sin_month, ft.cos_month, ft.lag_1, ft.lag_12, ft.mean_1_3, ft.volatility_1_3, ft.ratio_1_3, ft.variation_1_3, ft.frequency_1_3, ft.active_1_3, ft.mean_1_6, ft.volatility_1_6, ft.ratio_1_6, ft.variation_1_6, ft.frequency_1_6, ft.active_1_6, ft.mean_1_12, ft.volatility_1_12, ft.ratio_1_12, ft.variation_1_12, ft.frequency_1_12, ft.active_1_12, ft.mean_12_3, ft.volatility_12_3, ft.ratio_12_3, ft.variation_12_3, ft.frequency_12_3, ft.active_12_3, ft.mean_12_6, ft.volatility_12_6, ft.ratio_12_6, ft.variation_12_6, ft.frequency_12_6, ft.active_12_6, ft.mean_12_12, ft.volatility_12_12, ft.ratio_12_12, ft.variation_12_12, ft.frequency_12_12, ft.active_12_12
  FROM facts f LEFT JOIN feats ft
    ON ft.k = f.issuer_category AND ft.month = CAST(date_trunc('month', f.period) AS DATE)
),
modelling AS (
  SELECT * FROM attached
  WHERE period IS NULL OR NOT (period BETWEEN DATE '2020-01-01' AND DATE '2020-12-31')
)
SELECT col_a AS column_name, pairs, corr FROM (
SELECT 'avg_ticket' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE avg_ticket IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE avg_ticket IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, avg_ticket) > 0 AND regr_syy(amount, avg_ticket) > 0
    AND NOT isnan(regr_sxy(amount, avg_ticket) / sqrt(regr_sxx(amount, avg_ticket) * regr_syy(amount, avg_ticket)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, avg_ticket) / sqrt(regr_sxx(amount, avg_ticket) * regr_syy(amount, avg_ticket)))) END AS corr FROM modelling
UNION ALL
SELECT 'interest_amount' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE interest_amount IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE interest_amount IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, interest_amount) > 0 AND regr_syy(amount, interest_amount) > 0
    AND NOT isnan(regr_sxy(amount, interest_amount) / sqrt(regr_sxx(amount, interest_amount) * regr_syy(amount, interest_amount)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, interest_amount) / sqrt(regr_sxx(amount, interest_amount) * regr_syy(amount, interest_amount)))) END AS corr FROM modelling
UNION ALL
SELECT 'insurance_rate' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE insurance_rate IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE insurance_rate IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, insurance_rate) > 0 AND regr_syy(amount, insurance_rate) > 0
    AND NOT isnan(regr_sxy(amount, insurance_rate) / sqrt(regr_sxx(amount, insurance_rate) * regr_syy(amount, insurance_rate)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, insurance_rate) / sqrt(regr_sxx(amount, insurance_rate) * regr_syy(amount, insurance_rate)))) END AS corr FROM modelling
UNION ALL
SELECT 'sin_month' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE sin_month IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE sin_month IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, sin_month) > 0 AND regr_syy(amount, sin_month) > 0
    AND NOT isnan(regr_sxy(amount, sin_month) / sqrt(regr_sxx(amount, sin_month) * regr_syy(amount, sin_month)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, sin_month) / sqrt(regr_sxx(amount, sin_month) * regr_syy(amount, sin_month)))) END AS corr FROM modelling
UNION ALL
SELECT 'cos_month' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE cos_month IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE cos_month IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, cos_month) > 0 AND regr_syy(amount, cos_month) > 0
    AND NOT isnan(regr_sxy(amount, cos_month) / sqrt(regr_sxx(amount, cos_month) * regr_syy(amount, cos_month)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, cos_month) / sqrt(regr_sxx(amount, cos_month) * regr_syy(amount, cos_month)))) END AS corr FROM modelling
UNION ALL
SELECT 'lag_1' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE lag_1 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, lag_1) > 0 AND regr_syy(amount, lag_1) > 0
    AND NOT isnan(regr_sxy(amount, lag_1) / sqrt(regr_sxx(amount, lag_1) * regr_syy(amount, lag_1)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, lag_1) / sqrt(regr_sxx(amount, lag_1) * regr_syy(amount, lag_1)))) END AS corr FROM modelling
UNION ALL
SELECT 'lag_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE lag_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, lag_12) > 0 AND regr_syy(amount, lag_12) > 0
    AND NOT isnan(regr_sxy(amount, lag_12) / sqrt(regr_sxx(amount, lag_12) * regr_syy(amount, lag_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, lag_12) / sqrt(regr_sxx(amount, lag_12) * regr_syy(amount, lag_12)))) END AS corr FROM modelling
UNION ALL
SELECT 'mean_1_3' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE mean_1_3 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE mean_1_3 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, mean_1_3) > 0 AND regr_syy(amount, mean_1_3) > 0
    AND NOT isnan(regr_sxy(amount, mean_1_3) / sqrt(regr_sxx(amount, mean_1_3) * regr_syy(amount, mean_1_3)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, mean_1_3) / sqrt(regr_sxx(amount, mean_1_3) * regr_syy(amount, mean_1_3)))) END AS corr FROM modelling
UNION ALL
SELECT 'volatility_1_3' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE volatility_1_3 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE volatility_1_3 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, volatility_1_3) > 0 AND regr_syy(amount, volatility_1_3) > 0
    AND NOT isnan(regr_sxy(amount, volatility_1_3) / sqrt(regr_sxx(amount, volatility_1_3) * regr_syy(amount, volatility_1_3)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, volatility_1_3) / sqrt(regr_sxx(amount, volatility_1_3) * regr_syy(amount, volatility_1_3)))) END AS corr FROM modelling
UNION ALL
SELECT 'ratio_1_3' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE ratio_1_3 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE ratio_1_3 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, ratio_1_3) > 0 AND regr_syy(amount, ratio_1_3) > 0
    AND NOT isnan(regr_sxy(amount, ratio_1_3) / sqrt(regr_sxx(amount, ratio_1_3) * regr_syy(amount, ratio_1_3)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, ratio_1_3) / sqrt(regr_sxx(amount, ratio_1_3) * regr_syy(amount, ratio_1_3)))) END AS corr FROM modelling
UNION ALL
SELECT 'variation_1_3' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE variation_1_3 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE variation_1_3 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, variation_1_3) > 0 AND regr_syy(amount, variation_1_3) > 0
    AND NOT isnan(regr_sxy(amount, variation_1_3) / sqrt(regr_sxx(amount, variation_1_3) * regr_syy(amount, variation_1_3)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, variation_1_3) / sqrt(regr_sxx(amount, variation_1_3) * regr_syy(amount, variation_1_3)))) END AS corr FROM modelling
UNION ALL
SELECT 'frequency_1_3' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE frequency_1_3 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE frequency_1_3 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, frequency_1_3) > 0 AND regr_syy(amount, frequency_1_3) > 0
    AND NOT isnan(regr_sxy(amount, frequency_1_3) / sqrt(regr_sxx(amount, frequency_1_3) * regr_syy(amount, frequency_1_3)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, frequency_1_3) / sqrt(regr_sxx(amount, frequency_1_3) * regr_syy(amount, frequency_1_3)))) END AS corr FROM modelling
UNION ALL
SELECT 'active_1_3' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE active_1_3 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE active_1_3 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, active_1_3) > 0 AND regr_syy(amount, active_1_3) > 0
    AND NOT isnan(regr_sxy(amount, active_1_3) / sqrt(regr_sxx(amount, active_1_3) * regr_syy(amount, active_1_3)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, active_1_3) / sqrt(regr_sxx(amount, active_1_3) * regr_syy(amount, active_1_3)))) END AS corr FROM modelling
UNION ALL
SELECT 'mean_1_6' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE mean_1_6 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE mean_1_6 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, mean_1_6) > 0 AND regr_syy(amount, mean_1_6) > 0
    AND NOT isnan(regr_sxy(amount, mean_1_6) / sqrt(regr_sxx(amount, mean_1_6) * regr_syy(amount, mean_1_6)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, mean_1_6) / sqrt(regr_sxx(amount, mean_1_6) * regr_syy(amount, mean_1_6)))) END AS corr FROM modelling
UNION ALL
SELECT 'volatility_1_6' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE volatility_1_6 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE volatility_1_6 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, volatility_1_6) > 0 AND regr_syy(amount, volatility_1_6) > 0
    AND NOT isnan(regr_sxy(amount, volatility_1_6) / sqrt(regr_sxx(amount, volatility_1_6) * regr_syy(amount, volatility_1_6)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, volatility_1_6) / sqrt(regr_sxx(amount, volatility_1_6) * regr_syy(amount, volatility_1_6)))) END AS corr FROM modelling
UNION ALL
SELECT 'ratio_1_6' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE ratio_1_6 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE ratio_1_6 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, ratio_1_6) > 0 AND regr_syy(amount, ratio_1_6) > 0
    AND NOT isnan(regr_sxy(amount, ratio_1_6) / sqrt(regr_sxx(amount, ratio_1_6) * regr_syy(amount, ratio_1_6)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, ratio_1_6) / sqrt(regr_sxx(amount, ratio_1_6) * regr_syy(amount, ratio_1_6)))) END AS corr FROM modelling
UNION ALL
SELECT 'variation_1_6' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE variation_1_6 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE variation_1_6 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, variation_1_6) > 0 AND regr_syy(amount, variation_1_6) > 0
    AND NOT isnan(regr_sxy(amount, variation_1_6) / sqrt(regr_sxx(amount, variation_1_6) * regr_syy(amount, variation_1_6)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, variation_1_6) / sqrt(regr_sxx(amount, variation_1_6) * regr_syy(amount, variation_1_6)))) END AS corr FROM modelling
UNION ALL
SELECT 'frequency_1_6' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE frequency_1_6 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE frequency_1_6 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, frequency_1_6) > 0 AND regr_syy(amount, frequency_1_6) > 0
    AND NOT isnan(regr_sxy(amount, frequency_1_6) / sqrt(regr_sxx(amount, frequency_1_6) * regr_syy(amount, frequency_1_6)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, frequency_1_6) / sqrt(regr_sxx(amount, frequency_1_6) * regr_syy(amount, frequency_1_6)))) END AS corr FROM modelling
UNION ALL
SELECT 'active_1_6' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE active_1_6 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE active_1_6 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, active_1_6) > 0 AND regr_syy(amount, active_1_6) > 0
    AND NOT isnan(regr_sxy(amount, active_1_6) / sqrt(regr_sxx(amount, active_1_6) * regr_syy(amount, active_1_6)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, active_1_6) / sqrt(regr_sxx(amount, active_1_6) * regr_syy(amount, active_1_6)))) END AS corr FROM modelling
UNION ALL
SELECT 'mean_1_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE mean_1_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE mean_1_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, mean_1_12) > 0 AND regr_syy(amount, mean_1_12) > 0
    AND NOT isnan(regr_sxy(amount, mean_1_12) / sqrt(regr_sxx(amount, mean_1_12) * regr_syy(amount, mean_1_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, mean_1_12) / sqrt(regr_sxx(amount, mean_1_12) * regr_syy(amount, mean_1_12)))) END AS corr FROM modelling
UNION ALL
SELECT 'volatility_1_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE volatility_1_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE volatility_1_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, volatility_1_12) > 0 AND regr_syy(amount, volatility_1_12) > 0
    AND NOT isnan(regr_sxy(amount, volatility_1_12) / sqrt(regr_sxx(amount, volatility_1_12) * regr_syy(amount, volatility_1_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, volatility_1_12) / sqrt(regr_sxx(amount, volatility_1_12) * regr_syy(amount, volatility_1_12)))) END AS corr FROM modelling
UNION ALL
SELECT 'ratio_1_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE ratio_1_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE ratio_1_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, ratio_1_12) > 0 AND regr_syy(amount, ratio_1_12) > 0
    AND NOT isnan(regr_sxy(amount, ratio_1_12) / sqrt(regr_sxx(amount, ratio_1_12) * regr_syy(amount, ratio_1_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, ratio_1_12) / sqrt(regr_sxx(amount, ratio_1_12) * regr_syy(amount, ratio_1_12)))) END AS corr FROM modelling
UNION ALL
SELECT 'variation_1_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE variation_1_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE variation_1_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, variation_1_12) > 0 AND regr_syy(amount, variation_1_12) > 0
    AND NOT isnan(regr_sxy(amount, variation_1_12) / sqrt(regr_sxx(amount, variation_1_12) * regr_syy(amount, variation_1_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, variation_1_12) / sqrt(regr_sxx(amount, variation_1_12) * regr_syy(amount, variation_1_12)))) END AS corr FROM modelling
UNION ALL
SELECT 'frequency_1_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE frequency_1_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE frequency_1_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, frequency_1_12) > 0 AND regr_syy(amount, frequency_1_12) > 0
    AND NOT isnan(regr_sxy(amount, frequency_1_12) / sqrt(regr_sxx(amount, frequency_1_12) * regr_syy(amount, frequency_1_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, frequency_1_12) / sqrt(regr_sxx(amount, frequency_1_12) * regr_syy(amount, frequency_1_12)))) END AS corr FROM modelling
UNION ALL
SELECT 'active_1_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE active_1_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE active_1_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, active_1_12) > 0 AND regr_syy(amount, active_1_12) > 0
    AND NOT isnan(regr_sxy(amount, active_1_12) / sqrt(regr_sxx(amount, active_1_12) * regr_syy(amount, active_1_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, active_1_12) / sqrt(regr_sxx(amount, active_1_12) * regr_syy(amount, active_1_12)))) END AS corr FROM modelling
UNION ALL
SELECT 'mean_12_3' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE mean_12_3 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE mean_12_3 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, mean_12_3) > 0 AND regr_syy(amount, mean_12_3) > 0
    AND NOT isnan(regr_sxy(amount, mean_12_3) / sqrt(regr_sxx(amount, mean_12_3) * regr_syy(amount, mean_12_3)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, mean_12_3) / sqrt(regr_sxx(amount, mean_12_3) * regr_syy(amount, mean_12_3)))) END AS corr FROM modelling
UNION ALL
SELECT 'volatility_12_3' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE volatility_12_3 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE volatility_12_3 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, volatility_12_3) > 0 AND regr_syy(amount, volatility_12_3) > 0
    AND NOT isnan(regr_sxy(amount, volatility_12_3) / sqrt(regr_sxx(amount, volatility_12_3) * regr_syy(amount, volatility_12_3)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, volatility_12_3) / sqrt(regr_sxx(amount, volatility_12_3) * regr_syy(amount, volatility_12_3)))) END AS corr FROM modelling
UNION ALL
SELECT 'ratio_12_3' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE ratio_12_3 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE ratio_12_3 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, ratio_12_3) > 0 AND regr_syy(amount, ratio_12_3) > 0
    AND NOT isnan(regr_sxy(amount, ratio_12_3) / sqrt(regr_sxx(amount, ratio_12_3) * regr_syy(amount, ratio_12_3)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, ratio_12_3) / sqrt(regr_sxx(amount, ratio_12_3) * regr_syy(amount, ratio_12_3)))) END AS corr FROM modelling
UNION ALL
SELECT 'variation_12_3' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE variation_12_3 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE variation_12_3 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, variation_12_3) > 0 AND regr_syy(amount, variation_12_3) > 0
    AND NOT isnan(regr_sxy(amount, variation_12_3) / sqrt(regr_sxx(amount, variation_12_3) * regr_syy(amount, variation_12_3)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, variation_12_3) / sqrt(regr_sxx(amount, variation_12_3) * regr_syy(amount, variation_12_3)))) END AS corr FROM modelling
UNION ALL
SELECT 'frequency_12_3' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE frequency_12_3 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE frequency_12_3 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, frequency_12_3) > 0 AND regr_syy(amount, frequency_12_3) > 0
    AND NOT isnan(regr_sxy(amount, frequency_12_3) / sqrt(regr_sxx(amount, frequency_12_3) * regr_syy(amount, frequency_12_3)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, frequency_12_3) / sqrt(regr_sxx(amount, frequency_12_3) * regr_syy(amount, frequency_12_3)))) END AS corr FROM modelling
UNION ALL
SELECT 'active_12_3' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE active_12_3 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE active_12_3 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, active_12_3) > 0 AND regr_syy(amount, active_12_3) > 0
    AND NOT isnan(regr_sxy(amount, active_12_3) / sqrt(regr_sxx(amount, active_12_3) * regr_syy(amount, active_12_3)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, active_12_3) / sqrt(regr_sxx(amount, active_12_3) * regr_syy(amount, active_12_3)))) END AS corr FROM modelling
UNION ALL
SELECT 'mean_12_6' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE mean_12_6 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE mean_12_6 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, mean_12_6) > 0 AND regr_syy(amount, mean_12_6) > 0
    AND NOT isnan(regr_sxy(amount, mean_12_6) / sqrt(regr_sxx(amount, mean_12_6) * regr_syy(amount, mean_12_6)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, mean_12_6) / sqrt(regr_sxx(amount, mean_12_6) * regr_syy(amount, mean_12_6)))) END AS corr FROM modelling
UNION ALL
SELECT 'volatility_12_6' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE volatility_12_6 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE volatility_12_6 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, volatility_12_6) > 0 AND regr_syy(amount, volatility_12_6) > 0
    AND NOT isnan(regr_sxy(amount, volatility_12_6) / sqrt(regr_sxx(amount, volatility_12_6) * regr_syy(amount, volatility_12_6)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, volatility_12_6) / sqrt(regr_sxx(amount, volatility_12_6) * regr_syy(amount, volatility_12_6)))) END AS corr FROM modelling
UNION ALL
SELECT 'ratio_12_6' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE ratio_12_6 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE ratio_12_6 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, ratio_12_6) > 0 AND regr_syy(amount, ratio_12_6) > 0
    AND NOT isnan(regr_sxy(amount, ratio_12_6) / sqrt(regr_sxx(amount, ratio_12_6) * regr_syy(amount, ratio_12_6)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, ratio_12_6) / sqrt(regr_sxx(amount, ratio_12_6) * regr_syy(amount, ratio_12_6)))) END AS corr FROM modelling
UNION ALL
SELECT 'variation_12_6' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE variation_12_6 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE variation_12_6 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, variation_12_6) > 0 AND regr_syy(amount, variation_12_6) > 0
    AND NOT isnan(regr_sxy(amount, variation_12_6) / sqrt(regr_sxx(amount, variation_12_6) * regr_syy(amount, variation_12_6)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, variation_12_6) / sqrt(regr_sxx(amount, variation_12_6) * regr_syy(amount, variation_12_6)))) END AS corr FROM modelling
UNION ALL
SELECT 'frequency_12_6' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE frequency_12_6 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE frequency_12_6 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, frequency_12_6) > 0 AND regr_syy(amount, frequency_12_6) > 0
    AND NOT isnan(regr_sxy(amount, frequency_12_6) / sqrt(regr_sxx(amount, frequency_12_6) * regr_syy(amount, frequency_12_6)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, frequency_12_6) / sqrt(regr_sxx(amount, frequency_12_6) * regr_syy(amount, frequency_12_6)))) END AS corr FROM modelling
UNION ALL
SELECT 'active_12_6' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE active_12_6 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE active_12_6 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, active_12_6) > 0 AND regr_syy(amount, active_12_6) > 0
    AND NOT isnan(regr_sxy(amount, active_12_6) / sqrt(regr_sxx(amount, active_12_6) * regr_syy(amount, active_12_6)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, active_12_6) / sqrt(regr_sxx(amount, active_12_6) * regr_syy(amount, active_12_6)))) END AS corr FROM modelling
UNION ALL
SELECT 'mean_12_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE mean_12_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE mean_12_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, mean_12_12) > 0 AND regr_syy(amount, mean_12_12) > 0
    AND NOT isnan(regr_sxy(amount, mean_12_12) / sqrt(regr_sxx(amount, mean_12_12) * regr_syy(amount, mean_12_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, mean_12_12) / sqrt(regr_sxx(amount, mean_12_12) * regr_syy(amount, mean_12_12)))) END AS corr FROM modelling
UNION ALL
SELECT 'volatility_12_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE volatility_12_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE volatility_12_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, volatility_12_12) > 0 AND regr_syy(amount, volatility_12_12) > 0
    AND NOT isnan(regr_sxy(amount, volatility_12_12) / sqrt(regr_sxx(amount, volatility_12_12) * regr_syy(amount, volatility_12_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, volatility_12_12) / sqrt(regr_sxx(amount, volatility_12_12) * regr_syy(amount, volatility_12_12)))) END AS corr FROM modelling
UNION ALL
SELECT 'ratio_12_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE ratio_12_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE ratio_12_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, ratio_12_12) > 0 AND regr_syy(amount, ratio_12_12) > 0
    AND NOT isnan(regr_sxy(amount, ratio_12_12) / sqrt(regr_sxx(amount, ratio_12_12) * regr_syy(amount, ratio_12_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, ratio_12_12) / sqrt(regr_sxx(amount, ratio_12_12) * regr_syy(amount, ratio_12_12)))) END AS corr FROM modelling
UNION ALL
SELECT 'variation_12_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE variation_12_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE variation_12_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, variation_12_12) > 0 AND regr_syy(amount, variation_12_12) > 0
    AND NOT isnan(regr_sxy(amount, variation_12_12) / sqrt(regr_sxx(amount, variation_12_12) * regr_syy(amount, variation_12_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, variation_12_12) / sqrt(regr_sxx(amount, variation_12_12) * regr_syy(amount, variation_12_12)))) END AS corr FROM modelling
UNION ALL
SELECT 'frequency_12_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE frequency_12_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE frequency_12_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, frequency_12_12) > 0 AND regr_syy(amount, frequency_12_12) > 0
    AND NOT isnan(regr_sxy(amount, frequency_12_12) / sqrt(regr_sxx(amount, frequency_12_12) * regr_syy(amount, frequency_12_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, frequency_12_12) / sqrt(regr_sxx(amount, frequency_12_12) * regr_syy(amount, frequency_12_12)))) END AS corr FROM modelling
UNION ALL
SELECT 'active_12_12' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE active_12_12 IS NOT NULL AND amount IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE active_12_12 IS NOT NULL AND amount IS NOT NULL) >= 2 AND regr_sxx(amount, active_12_12) > 0 AND regr_syy(amount, active_12_12) > 0
    AND NOT isnan(regr_sxy(amount, active_12_12) / sqrt(regr_sxx(amount, active_12_12) * regr_syy(amount, active_12_12)))
    THEN greatest(-1.0, least(1.0, regr_sxy(amount, active_12_12) / sqrt(regr_sxx(amount, active_12_12) * regr_syy(amount, active_12_12)))) END AS corr FROM modelling
)
