-- Customer links of all cases (request, repair job and stand-alone invoice) to
-- every customer card carrying the case's customer number; NULL when none does.
WITH cases AS (
    SELECT 'AD-' || CAST(r.request_id AS VARCHAR) AS case_identifier, r.customer_number
    FROM requests r
    UNION ALL
    SELECT 'IR-' || CAST(v.intervention_id AS VARCHAR), v.customer_number
    FROM interventions v
    UNION ALL
    SELECT 'F-' || coalesce(CAST(i.number AS VARCHAR), ''), i.customer_number
    FROM invoices i
    WHERE i.offer_id IS NULL AND i.intervention_id IS NULL
      AND NOT EXISTS (SELECT 1 FROM deposits d WHERE d.invoice_id = i.invoice_id)
)
SELECT DISTINCT c.case_identifier, c.customer_number, k.data_id
FROM cases c
LEFT JOIN parties k ON k.kind = 'KLA' AND k.number = c.customer_number
WHERE c.customer_number IS NOT NULL
