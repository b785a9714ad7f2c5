WITH used AS (
  SELECT nullif(regexp_replace(borrower_doc, '[^0-9]', '', 'g'), '') AS borrower, CAST(date_trunc('month', period) AS DATE) AS month FROM credit_contracts
),
reg AS (SELECT DISTINCT nullif(regexp_replace(borrower_doc, '[^0-9]', '', 'g'), '') AS borrower FROM borrowers)
SELECT borrower, count(*) AS rows, min(month) AS first_month, max(month) AS last_month
FROM used WHERE borrower IS NOT NULL AND borrower NOT IN (SELECT borrower FROM reg WHERE borrower IS NOT NULL)
GROUP BY borrower
