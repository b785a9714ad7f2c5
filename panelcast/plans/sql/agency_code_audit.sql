SELECT status, count(*) AS rows FROM (
  SELECT CASE WHEN c.agency_code IS NULL THEN 'missing_code'
    WHEN a.agency_code IS NULL THEN 'unknown_agency'
    WHEN (c.cooperative_code IS NOT NULL AND c.cooperative_code <> a.cooperative_code) OR (c.central_code IS NOT NULL AND c.central_code <> a.central_code) THEN 'parent_mismatch'
    ELSE 'ok' END AS status
  FROM credit_contracts c LEFT JOIN agencies a ON a.agency_code = c.agency_code
) GROUP BY status
