-- One case per request chain row: each request with its EUR offers and their
-- EUR invoices, the contact and building of the request, and the offer's VAT,
-- reference, comment and cancellation.
WITH contacts AS (SELECT parent_number, number, data_id FROM parties WHERE kind = 'CON'),
buildings AS (SELECT parent_number, number, data_id FROM parties WHERE kind = 'GEB')
SELECT
    'AD-' || CAST(r.request_id AS VARCHAR) AS case_identifier,
    r.request_id,
    o.offer_id,
    CASE WHEN o.ordered THEN o.offer_id END AS order_id,
    i.invoice_id,
    CAST(NULL AS BIGINT) AS intervention_id,
    r.customer_number,
    c.data_id AS contact_data_id,
    b.data_id AS building_data_id,
    CASE WHEN o.vat_rate_id BETWEEN 0 AND 7 THEN o.vat_rate_id END AS vat_rate_id,
    o.reference,
    o.remark AS comment,
    CASE WHEN r.cancelled_at IS NOT NULL OR o.order_closed THEN 'cancelled' ELSE 'ongoing' END AS status,
    CASE WHEN r.cancelled_at IS NOT NULL OR o.order_closed
         THEN coalesce(r.cancellation_reason, o.close_reason) END AS cancel_reason,
    CAST(r.cancelled_at AS DATE) AS cancelled_on
FROM requests r
LEFT JOIN offers o ON o.request_id = r.request_id AND o.offer_currency = 'EUR'
LEFT JOIN invoices i ON i.offer_id = o.offer_id AND i.currency = 'EUR'
LEFT JOIN contacts c ON c.parent_number = r.customer_number AND c.number = r.contact_pos
LEFT JOIN buildings b ON b.parent_number = r.customer_number AND b.number = r.building_pos
