-- Per document, the lowest identifier among the cases that hold it, and how many identifiers there are.
WITH deposit_invoices AS (SELECT DISTINCT invoice_id FROM deposits WHERE invoice_id IS NOT NULL),
held AS (
    SELECT 'AD-' || r.request_id AS id, r.request_id AS request, o.offer_id AS offer,
           CASE WHEN o.ordered THEN o.offer_id END AS "order", i.invoice_id AS invoice, NULL AS intervention
    FROM requests r
    LEFT JOIN offers o ON o.request_id = r.request_id AND o.offer_currency = 'EUR'
    LEFT JOIN invoices i ON i.offer_id = o.offer_id AND i.currency = 'EUR'
    UNION ALL
    SELECT 'IR-' || v.intervention_id, NULL, NULL, NULL, i.invoice_id, v.intervention_id
    FROM interventions v LEFT JOIN invoices i ON i.intervention_id = v.intervention_id
    UNION ALL
    SELECT 'F-' || coalesce(CAST(number AS VARCHAR), ''), NULL, NULL, NULL, invoice_id, NULL
    FROM invoices
    WHERE offer_id IS NULL AND intervention_id IS NULL AND invoice_id NOT IN (SELECT invoice_id FROM deposit_invoices)
)
SELECT kind, document_id, min(id) AS case_identifier, count(DISTINCT id) AS cases
FROM held UNPIVOT (document_id FOR kind IN (request, offer, "order", invoice, intervention))
GROUP BY kind, document_id
