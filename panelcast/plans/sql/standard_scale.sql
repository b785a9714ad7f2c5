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
),
cut AS (SELECT CAST(max(period) - INTERVAL 3 MONTH AS DATE) AS cut_month FROM modelling),
labelled AS (
  SELECT m.*, c.cut_month, CASE WHEN m.period >= c.cut_month THEN 'oot' WHEN m.period < c.cut_month THEN 'development' END AS split
  FROM modelling m CROSS JOIN cut c
),
dev AS (SELECT * FROM labelled WHERE split = 'development'),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY issuer_category ASC NULLS LAST, period, contract_id, loaded_at) - 1 AS position FROM dev
),
holdout AS (
  SELECT *, CASE WHEN position >= (SELECT count(*) FROM dev) - ceil(0.2 * (SELECT count(*) FROM dev)) THEN 'test' ELSE 'train' END AS role
  FROM numbered
),
tr AS (SELECT * FROM holdout WHERE role = 'train'),
meds AS (SELECT quantile_cont(sin_month, 0.5) AS sin_month, quantile_cont(cos_month, 0.5) AS cos_month, quantile_cont(lag_1, 0.5) AS lag_1, quantile_cont(lag_12, 0.5) AS lag_12, quantile_cont(mean_1_3, 0.5) AS mean_1_3, quantile_cont(volatility_1_3, 0.5) AS volatility_1_3, quantile_cont(ratio_1_3, 0.5) AS ratio_1_3, quantile_cont(variation_1_3, 0.5) AS variation_1_3, quantile_cont(frequency_1_3, 0.5) AS frequency_1_3, quantile_cont(active_1_3, 0.5) AS active_1_3, quantile_cont(mean_1_6, 0.5) AS mean_1_6, quantile_cont(volatility_1_6, 0.5) AS volatility_1_6, quantile_cont(ratio_1_6, 0.5) AS ratio_1_6, quantile_cont(variation_1_6, 0.5) AS variation_1_6, quantile_cont(frequency_1_6, 0.5) AS frequency_1_6, quantile_cont(active_1_6, 0.5) AS active_1_6, quantile_cont(mean_1_12, 0.5) AS mean_1_12, quantile_cont(volatility_1_12, 0.5) AS volatility_1_12, quantile_cont(ratio_1_12, 0.5) AS ratio_1_12, quantile_cont(variation_1_12, 0.5) AS variation_1_12, quantile_cont(frequency_1_12, 0.5) AS frequency_1_12, quantile_cont(active_1_12, 0.5) AS active_1_12, quantile_cont(mean_12_3, 0.5) AS mean_12_3, quantile_cont(volatility_12_3, 0.5) AS volatility_12_3, quantile_cont(ratio_12_3, 0.5) AS ratio_12_3, quantile_cont(variation_12_3, 0.5) AS variation_12_3, quantile_cont(frequency_12_3, 0.5) AS frequency_12_3, quantile_cont(active_12_3, 0.5) AS active_12_3, quantile_cont(mean_12_6, 0.5) AS mean_12_6, quantile_cont(volatility_12_6, 0.5) AS volatility_12_6, quantile_cont(ratio_12_6, 0.5) AS ratio_12_6, quantile_cont(variation_12_6, 0.5) AS variation_12_6, quantile_cont(frequency_12_6, 0.5) AS frequency_12_6, quantile_cont(active_12_6, 0.5) AS active_12_6, quantile_cont(mean_12_12, 0.5) AS mean_12_12, quantile_cont(volatility_12_12, 0.5) AS volatility_12_12, quantile_cont(ratio_12_12, 0.5) AS ratio_12_12, quantile_cont(variation_12_12, 0.5) AS variation_12_12, quantile_cont(frequency_12_12, 0.5) AS frequency_12_12, quantile_cont(active_12_12, 0.5) AS active_12_12 FROM tr)
SELECT 'sin_month' AS column_name, avg(coalesce(tr.sin_month, meds.sin_month)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.sin_month, meds.sin_month)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.sin_month) IS NOT NULL
UNION ALL
SELECT 'cos_month' AS column_name, avg(coalesce(tr.cos_month, meds.cos_month)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.cos_month, meds.cos_month)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.cos_month) IS NOT NULL
UNION ALL
SELECT 'lag_1' AS column_name, avg(coalesce(tr.lag_1, meds.lag_1)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.lag_1, meds.lag_1)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.lag_1) IS NOT NULL
UNION ALL
SELECT 'lag_12' AS column_name, avg(coalesce(tr.lag_12, meds.lag_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.lag_12, meds.lag_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.lag_12) IS NOT NULL
UNION ALL
SELECT 'mean_1_3' AS column_name, avg(coalesce(tr.mean_1_3, meds.mean_1_3)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.mean_1_3, meds.mean_1_3)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.mean_1_3) IS NOT NULL
UNION ALL
SELECT 'volatility_1_3' AS column_name, avg(coalesce(tr.volatility_1_3, meds.volatility_1_3)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.volatility_1_3, meds.volatility_1_3)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.volatility_1_3) IS NOT NULL
UNION ALL
SELECT 'ratio_1_3' AS column_name, avg(coalesce(tr.ratio_1_3, meds.ratio_1_3)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.ratio_1_3, meds.ratio_1_3)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.ratio_1_3) IS NOT NULL
UNION ALL
SELECT 'variation_1_3' AS column_name, avg(coalesce(tr.variation_1_3, meds.variation_1_3)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.variation_1_3, meds.variation_1_3)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.variation_1_3) IS NOT NULL
UNION ALL
SELECT 'frequency_1_3' AS column_name, avg(coalesce(tr.frequency_1_3, meds.frequency_1_3)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.frequency_1_3, meds.frequency_1_3)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.frequency_1_3) IS NOT NULL
UNION ALL
SELECT 'active_1_3' AS column_name, avg(coalesce(tr.active_1_3, meds.active_1_3)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.active_1_3, meds.active_1_3)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.active_1_3) IS NOT NULL
UNION ALL
SELECT 'mean_1_6' AS column_name, avg(coalesce(tr.mean_1_6, meds.mean_1_6)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.mean_1_6, meds.mean_1_6)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.mean_1_6) IS NOT NULL
UNION ALL
SELECT 'volatility_1_6' AS column_name, avg(coalesce(tr.volatility_1_6, meds.volatility_1_6)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.volatility_1_6, meds.volatility_1_6)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.volatility_1_6) IS NOT NULL
UNION ALL
SELECT 'ratio_1_6' AS column_name, avg(coalesce(tr.ratio_1_6, meds.ratio_1_6)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.ratio_1_6, meds.ratio_1_6)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.ratio_1_6) IS NOT NULL
UNION ALL
SELECT 'variation_1_6' AS column_name, avg(coalesce(tr.variation_1_6, meds.variation_1_6)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.variation_1_6, meds.variation_1_6)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.variation_1_6) IS NOT NULL
UNION ALL
SELECT 'frequency_1_6' AS column_name, avg(coalesce(tr.frequency_1_6, meds.frequency_1_6)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.frequency_1_6, meds.frequency_1_6)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.frequency_1_6) IS NOT NULL
UNION ALL
SELECT 'active_1_6' AS column_name, avg(coalesce(tr.active_1_6, meds.active_1_6)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.active_1_6, meds.active_1_6)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.active_1_6) IS NOT NULL
UNION ALL
SELECT 'mean_1_12' AS column_name, avg(coalesce(tr.mean_1_12, meds.mean_1_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.mean_1_12, meds.mean_1_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.mean_1_12) IS NOT NULL
UNION ALL
SELECT 'volatility_1_12' AS column_name, avg(coalesce(tr.volatility_1_12, meds.volatility_1_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.volatility_1_12, meds.volatility_1_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.volatility_1_12) IS NOT NULL
UNION ALL
SELECT 'ratio_1_12' AS column_name, avg(coalesce(tr.ratio_1_12, meds.ratio_1_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.ratio_1_12, meds.ratio_1_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.ratio_1_12) IS NOT NULL
UNION ALL
SELECT 'variation_1_12' AS column_name, avg(coalesce(tr.variation_1_12, meds.variation_1_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.variation_1_12, meds.variation_1_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.variation_1_12) IS NOT NULL
UNION ALL
SELECT 'frequency_1_12' AS column_name, avg(coalesce(tr.frequency_1_12, meds.frequency_1_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.frequency_1_12, meds.frequency_1_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.frequency_1_12) IS NOT NULL
UNION ALL
SELECT 'active_1_12' AS column_name, avg(coalesce(tr.active_1_12, meds.active_1_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.active_1_12, meds.active_1_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.active_1_12) IS NOT NULL
UNION ALL
SELECT 'mean_12_3' AS column_name, avg(coalesce(tr.mean_12_3, meds.mean_12_3)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.mean_12_3, meds.mean_12_3)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.mean_12_3) IS NOT NULL
UNION ALL
SELECT 'volatility_12_3' AS column_name, avg(coalesce(tr.volatility_12_3, meds.volatility_12_3)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.volatility_12_3, meds.volatility_12_3)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.volatility_12_3) IS NOT NULL
UNION ALL
SELECT 'ratio_12_3' AS column_name, avg(coalesce(tr.ratio_12_3, meds.ratio_12_3)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.ratio_12_3, meds.ratio_12_3)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.ratio_12_3) IS NOT NULL
UNION ALL
SELECT 'variation_12_3' AS column_name, avg(coalesce(tr.variation_12_3, meds.variation_12_3)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.variation_12_3, meds.variation_12_3)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.variation_12_3) IS NOT NULL
UNION ALL
SELECT 'frequency_12_3' AS column_name, avg(coalesce(tr.frequency_12_3, meds.frequency_12_3)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.frequency_12_3, meds.frequency_12_3)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.frequency_12_3) IS NOT NULL
UNION ALL
SELECT 'active_12_3' AS column_name, avg(coalesce(tr.active_12_3, meds.active_12_3)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.active_12_3, meds.active_12_3)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.active_12_3) IS NOT NULL
UNION ALL
SELECT 'mean_12_6' AS column_name, avg(coalesce(tr.mean_12_6, meds.mean_12_6)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.mean_12_6, meds.mean_12_6)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.mean_12_6) IS NOT NULL
UNION ALL
SELECT 'volatility_12_6' AS column_name, avg(coalesce(tr.volatility_12_6, meds.volatility_12_6)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.volatility_12_6, meds.volatility_12_6)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.volatility_12_6) IS NOT NULL
UNION ALL
SELECT 'ratio_12_6' AS column_name, avg(coalesce(tr.ratio_12_6, meds.ratio_12_6)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.ratio_12_6, meds.ratio_12_6)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.ratio_12_6) IS NOT NULL
UNION ALL
SELECT 'variation_12_6' AS column_name, avg(coalesce(tr.variation_12_6, meds.variation_12_6)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.variation_12_6, meds.variation_12_6)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.variation_12_6) IS NOT NULL
UNION ALL
SELECT 'frequency_12_6' AS column_name, avg(coalesce(tr.frequency_12_6, meds.frequency_12_6)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.frequency_12_6, meds.frequency_12_6)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.frequency_12_6) IS NOT NULL
UNION ALL
SELECT 'active_12_6' AS column_name, avg(coalesce(tr.active_12_6, meds.active_12_6)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.active_12_6, meds.active_12_6)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.active_12_6) IS NOT NULL
UNION ALL
SELECT 'mean_12_12' AS column_name, avg(coalesce(tr.mean_12_12, meds.mean_12_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.mean_12_12, meds.mean_12_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.mean_12_12) IS NOT NULL
UNION ALL
SELECT 'volatility_12_12' AS column_name, avg(coalesce(tr.volatility_12_12, meds.volatility_12_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.volatility_12_12, meds.volatility_12_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.volatility_12_12) IS NOT NULL
UNION ALL
SELECT 'ratio_12_12' AS column_name, avg(coalesce(tr.ratio_12_12, meds.ratio_12_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.ratio_12_12, meds.ratio_12_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.ratio_12_12) IS NOT NULL
UNION ALL
SELECT 'variation_12_12' AS column_name, avg(coalesce(tr.variation_12_12, meds.variation_12_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.variation_12_12, meds.variation_12_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.variation_12_12) IS NOT NULL
UNION ALL
SELECT 'frequency_12_12' AS column_name, avg(coalesce(tr.frequency_12_12, meds.frequency_12_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.frequency_12_12, meds.frequency_12_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.frequency_12_12) IS NOT NULL
UNION ALL
SELECT 'active_12_12' AS column_name, avg(coalesce(tr.active_12_12, meds.active_12_12)) AS mean, coalesce(nullif(stddev_pop(coalesce(tr.active_12_12, meds.active_12_12)), 0), 1.0) AS scale FROM tr CROSS JOIN meds HAVING any_value(meds.active_12_12) IS NOT NULL
UNION ALL
SELECT 'month_number', avg(CAST(month(period) AS DOUBLE)), coalesce(nullif(stddev_pop(CAST(month(period) AS DOUBLE)), 0), 1.0) FROM tr
UNION ALL
SELECT 'year', avg(CAST(year(period) AS DOUBLE)), coalesce(nullif(stddev_pop(CAST(year(period) AS DOUBLE)), 0), 1.0) FROM tr
