-- Case links to the building entities named by (customer number, position), over all three kinds of case.
WITH cases AS (
    SELECT 'AD-' || CAST(r.request_id AS VARCHAR) AS case_identifier, r.customer_number,
           r.contact_pos, r.building_pos
    FROM requests r
    UNION ALL
    SELECT 'IR-' || CAST(v.intervention_id AS VARCHAR), v.customer_number, v.contact_pos, v.building_pos
    FROM interventions v
    UNION ALL
    SELECT 'F-' || coalesce(CAST(i.number AS VARCHAR), ''), i.customer_number, i.contact_pos, i.building_pos
    FROM invoices i
    WHERE i.offer_id IS NULL AND i.intervention_id IS NULL
      AND NOT EXISTS (SELECT 1 FROM deposits d WHERE d.invoice_id = i.invoice_id)
)
SELECT DISTINCT c.case_identifier, p.data_id AS building_data_id
FROM cases c
JOIN parties p ON p.kind = 'GEB' AND p.parent_number = c.customer_number AND p.number = c.building_pos
