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
m AS (SELECT count(*) AS m, count(*) // 4 AS t FROM tr),
folds AS (SELECT CAST(i AS INTEGER) AS fold, m.m - (3 - i) * m.t AS a, m.t FROM range(3) r(i) CROSS JOIN m),
fr AS (SELECT f.fold, CASE WHEN tr.position < f.a THEN 'train' ELSE 'validate' END AS frole, tr.amount, tr.lag_1, tr.mean_1_3 FROM tr JOIN folds f ON tr.position < f.a + f.t),
gmed AS (SELECT fold, quantile_cont(lag_1, 0.5) AS md1, quantile_cont(mean_1_3, 0.5) AS md2 FROM fr WHERE frole = 'train' GROUP BY fold),
gimp AS (SELECT fr.fold, frole, amount, coalesce(lag_1, md1) AS x1, coalesce(mean_1_3, md2) AS x2 FROM fr JOIN gmed USING (fold)),
gsc AS (SELECT fold, avg(x1) AS mu1, coalesce(nullif(stddev_pop(x1), 0), 1.0) AS s1, avg(x2) AS mu2, coalesce(nullif(stddev_pop(x2), 0), 1.0) AS s2 FROM gimp WHERE frole = 'train' GROUP BY fold),
gz AS (SELECT gimp.fold, frole, amount, (x1 - mu1) / s1 AS z1, (x2 - mu2) / s2 AS z2 FROM gimp JOIN gsc USING (fold) WHERE amount IS NOT NULL),
gmom AS (SELECT fold, count(*) AS n, avg(amount) AS my, avg(z1) AS m1, avg(z2) AS m2, covar_pop(z1, z1) AS c11, covar_pop(z1, z2) AS c12,
  covar_pop(z2, z2) AS c22, covar_pop(z1, amount) AS c1y, covar_pop(z2, amount) AS c2y FROM gz WHERE frole = 'train' GROUP BY fold),
alphas AS (SELECT unnest([0.1, 1.0, 10.0]) AS alpha),
gsys AS (SELECT fold, alpha, n * c11 + alpha AS a11, n * c12 AS a12, n * c22 + alpha AS a22, n * c1y AS e1, n * c2y AS e2, my, m1, m2 FROM gmom CROSS JOIN alphas),
gcoef AS (SELECT fold, alpha, (e1 * a22 - a12 * e2) / (a11 * a22 - a12 * a12) AS b1, (a11 * e2 - a12 * e1) / (a11 * a22 - a12 * a12) AS b2, my, m1, m2 FROM gsys),
grid AS (SELECT alpha, gz.fold, count(*) AS rows, avg(abs(amount - (my - b1 * m1 - b2 * m2 + b1 * z1 + b2 * z2))) AS mae
  FROM gz JOIN gcoef USING (fold) WHERE frole = 'validate' GROUP BY alpha, gz.fold),
best AS (SELECT alpha AS best_alpha, avg(mae) AS mean_mae FROM grid GROUP BY alpha ORDER BY mean_mae, alpha LIMIT 1)
SELECT CAST(best_alpha AS DOUBLE) AS alpha, mean_mae, -mean_mae AS score, 'neg_mean_absolute_error' AS metric FROM best
