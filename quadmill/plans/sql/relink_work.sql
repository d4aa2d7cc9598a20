-- Work records per invoice and listed technician: relinked when the invoice is a
-- converted final invoice (EUR and not a deposit invoice).
SELECT
    invoice_id,
    CAST(generate_subscripts(worked_by, 1) AS BIGINT) AS position,
    coalesce(currency = 'EUR', false)
        AND NOT EXISTS (SELECT 1 FROM deposits d WHERE d.invoice_id = invoices.invoice_id) AS relinked
FROM invoices
WHERE worked_by IS NOT NULL
