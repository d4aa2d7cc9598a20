-- One case per repair job and each of its invoices (any currency), with the
-- job's contact and building and the invoice's VAT, reference and comment.
WITH contacts AS (SELECT parent_number, number, data_id FROM parties WHERE kind = 'CON'),
buildings AS (SELECT parent_number, number, data_id FROM parties WHERE kind = 'GEB')
SELECT
    'IR-' || CAST(v.intervention_id AS VARCHAR) AS case_identifier,
    CAST(NULL AS BIGINT) AS request_id,
    CAST(NULL AS BIGINT) AS offer_id,
    CAST(NULL AS BIGINT) AS order_id,
    i.invoice_id,
    v.intervention_id,
    v.customer_number,
    c.data_id AS contact_data_id,
    b.data_id AS building_data_id,
    CASE WHEN i.vat_rate_id BETWEEN 0 AND 7 THEN i.vat_rate_id END AS vat_rate_id,
    i.reference,
    i.remark AS comment,
    CASE WHEN v.cancelled_at IS NOT NULL THEN 'cancelled' ELSE 'ongoing' END AS status,
    CASE WHEN v.cancelled_at IS NOT NULL THEN v.cancellation_reason END AS cancel_reason,
    CAST(v.cancelled_at AS DATE) AS cancelled_on
FROM interventions v
LEFT JOIN invoices i ON i.intervention_id = v.intervention_id
LEFT JOIN contacts c ON c.parent_number = v.customer_number AND c.number = v.contact_pos
LEFT JOIN buildings b ON b.parent_number = v.customer_number AND b.number = v.building_pos
