WITH facts AS (
  SELECT contract_id, period, issuer_category, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, central_code, cooperative_code, agency_code, borrower_doc, avg_ticket, interest_amount, insurance_rate, contract_count, crop, purpose, program, state, notes, loaded_at
  FROM credit_contracts
),
sparse AS (
  SELECT agency_code AS k, CAST(date_trunc('month', period) AS DATE) AS month,
         CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total
  FROM facts
  WHERE agency_code IS NOT NULL AND period IS NOT NULL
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
)
SELECT k AS agency_code, month, total, sin_month, cos_month, lag_1, lag_12, mean_1_3, volatility_1_3, ratio_1_3, variation_1_3, frequency_1_3, active_1_3, mean_1_6, volatility_1_6, ratio_1_6, variation_1_6, frequency_1_6, active_1_6, mean_1_12, volatility_1_12, ratio_1_12, variation_1_12, frequency_1_12, active_1_12, mean_12_3, volatility_12_3, ratio_12_3, variation_12_3, frequency_12_3, active_12_3, mean_12_6, volatility_12_6, ratio_12_6, variation_12_6, frequency_12_6, active_12_6, mean_12_12, volatility_12_12, ratio_12_12, variation_12_12, frequency_12_12, active_12_12 FROM feats
