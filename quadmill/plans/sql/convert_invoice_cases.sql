-- One case per stand-alone invoice: no offer, no repair job, not a deposit invoice.
WITH contacts AS (SELECT parent_number, number, data_id FROM parties WHERE kind = 'CON'),
buildings AS (SELECT parent_number, number, data_id FROM parties WHERE kind = 'GEB')
SELECT
    'F-' || coalesce(CAST(i.number AS VARCHAR), '') AS case_identifier,
    CAST(NULL AS BIGINT) AS request_id,
    CAST(NULL AS BIGINT) AS offer_id,
    CAST(NULL AS BIGINT) AS order_id,
    i.invoice_id,
    CAST(NULL AS BIGINT) AS intervention_id,
    i.customer_number,
    c.data_id AS contact_data_id,
    b.data_id AS building_data_id,
    CASE WHEN i.vat_rate_id BETWEEN 0 AND 7 THEN i.vat_rate_id END AS vat_rate_id,
    i.reference,
    i.remark AS comment,
    CAST(NULL AS VARCHAR) AS status,
    CAST(NULL AS VARCHAR) AS cancel_reason,
    CAST(NULL AS DATE) AS cancelled_on
FROM invoices i
LEFT JOIN contacts c ON c.parent_number = i.customer_number AND c.number = i.contact_pos
LEFT JOIN buildings b ON b.parent_number = i.customer_number AND b.number = i.building_pos
WHERE i.offer_id IS NULL AND i.intervention_id IS NULL
  AND NOT EXISTS (SELECT 1 FROM deposits d WHERE d.invoice_id = i.invoice_id)
