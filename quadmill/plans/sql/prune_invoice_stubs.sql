-- Invoice links made by the request, repair and stand-alone case conversions:
-- kept only when the invoice was not converted (not in EUR).
WITH links AS (
    SELECT 'AD-' || CAST(r.request_id AS VARCHAR) AS case_identifier, i.invoice_id, i.currency
    FROM requests r
    JOIN offers o ON o.request_id = r.request_id AND o.offer_currency = 'EUR'
    JOIN invoices i ON i.offer_id = o.offer_id AND i.currency = 'EUR'
    UNION ALL
    SELECT 'IR-' || CAST(v.intervention_id AS VARCHAR), i.invoice_id, i.currency
    FROM interventions v
    JOIN invoices i ON i.intervention_id = v.intervention_id
    UNION ALL
    SELECT 'F-' || coalesce(CAST(i.number AS VARCHAR), ''), i.invoice_id, i.currency
    FROM invoices i
    WHERE i.offer_id IS NULL AND i.intervention_id IS NULL
      AND NOT EXISTS (SELECT 1 FROM deposits d WHERE d.invoice_id = i.invoice_id)
)
SELECT DISTINCT case_identifier, invoice_id, NOT coalesce(currency = 'EUR', false) AS kept
FROM links
