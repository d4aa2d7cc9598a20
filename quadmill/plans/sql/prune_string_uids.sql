-- Customer numbers used by cases that also carry a text uid (every customer
-- party with that number gives one); after pruning only the integer uid is left.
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
SELECT DISTINCT c.customer_number, false AS text_uid_left
FROM cases c
JOIN parties k ON k.kind = 'KLA' AND k.number = c.customer_number
