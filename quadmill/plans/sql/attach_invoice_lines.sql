-- Invoice lines (one row per line id, the lowest row when repeats differ) with
-- an invoice id: attached when that invoice is a converted final invoice (EUR
-- and not a deposit invoice).
WITH lines AS (
    SELECT line_id, invoice_id
    FROM (
        SELECT
            *,
            row_number() OVER (
                PARTITION BY line_id
                ORDER BY order_id NULLS FIRST, invoice_id NULLS FIRST, vat_rate_id NULLS FIRST, seq NULLS FIRST,
                         currency NULLS FIRST, description NULLS FIRST, amount NULLS FIRST
            ) AS rn
        FROM invoice_lines
    )
    WHERE rn = 1
)
SELECT
    l.line_id,
    l.invoice_id,
    EXISTS (
        SELECT 1 FROM invoices i
        WHERE i.invoice_id = l.invoice_id AND i.currency = 'EUR'
          AND NOT EXISTS (SELECT 1 FROM deposits d WHERE d.invoice_id = i.invoice_id)
    ) AS attached
FROM lines l
WHERE l.invoice_id IS NOT NULL
