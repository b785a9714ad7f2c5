SELECT CAST(date_trunc('month', period) AS DATE) AS month,
  CAST((year(loaded_at AT TIME ZONE 'UTC') * 12 + month(loaded_at AT TIME ZONE 'UTC')) - (year(period) * 12 + month(period)) AS INTEGER) AS months_late,
  count(*) AS rows
FROM credit_contracts WHERE period IS NOT NULL GROUP BY 1, 2
