-- Links from each case to the final invoices among its parts: the case is the
-- one convert_invoices assigns (by order, else by invoice); the sentinel case
-- gets no links.
WITH deposit_invoice AS (
    SELECT invoice_id, min(offer_id) AS offer_id
    FROM deposits
    WHERE invoice_id IS NOT NULL
    GROUP BY invoice_id
),
paid AS (
    SELECT offer_id, sum(amount) AS total
    FROM deposits
    WHERE is_deposit AND offer_id IS NOT NULL
    GROUP BY offer_id
),
order_case AS (
    SELECT o.offer_id, min('AD-' || CAST(r.request_id AS VARCHAR)) AS case_identifier
    FROM offers o
    JOIN requests r ON r.request_id = o.request_id
    WHERE o.offer_currency = 'EUR' AND o.ordered
    GROUP BY o.offer_id
),
invoice_case AS (
    SELECT invoice_id, min(case_identifier) AS case_identifier
    FROM (
        SELECT i.invoice_id, 'AD-' || CAST(r.request_id AS VARCHAR) AS case_identifier
        FROM invoices i
        JOIN offers o ON o.offer_id = i.offer_id AND o.offer_currency = 'EUR'
        JOIN requests r ON r.request_id = o.request_id
        WHERE i.currency = 'EUR'
        UNION ALL
        SELECT i.invoice_id, 'IR-' || CAST(v.intervention_id AS VARCHAR)
        FROM invoices i
        JOIN interventions v ON v.intervention_id = i.intervention_id
        UNION ALL
        SELECT i.invoice_id, 'F-' || coalesce(CAST(i.number AS VARCHAR), '')
        FROM invoices i
        WHERE i.offer_id IS NULL AND i.intervention_id IS NULL
          AND NOT EXISTS (SELECT 1 FROM deposits d WHERE d.invoice_id = i.invoice_id)
    )
    GROUP BY invoice_id
)
SELECT DISTINCT
    CASE
        WHEN coalesce(i.offer_id, di.offer_id) IS NOT NULL THEN coalesce(oc.case_identifier, 'undefined')
        ELSE coalesce(ic.case_identifier, 'undefined')
    END AS case_identifier,
    i.invoice_id
FROM invoices i
LEFT JOIN deposit_invoice di ON di.invoice_id = i.invoice_id
LEFT JOIN order_case oc ON oc.offer_id = coalesce(i.offer_id, di.offer_id)
LEFT JOIN invoice_case ic ON ic.invoice_id = i.invoice_id
WHERE i.currency = 'EUR' AND di.invoice_id IS NULL
  AND (CASE
        WHEN coalesce(i.offer_id, di.offer_id) IS NOT NULL THEN coalesce(oc.case_identifier, 'undefined')
        ELSE coalesce(ic.case_identifier, 'undefined')
       END) <> 'undefined'
