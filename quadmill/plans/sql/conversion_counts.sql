-- True record counts of the line, invoice, phone, e-mail and staff conversions.
SELECT 'convert_offer_lines' AS job, count(*) AS records FROM offer_lines
UNION ALL
SELECT 'convert_invoice_lines', count(DISTINCT line_id) FROM invoice_lines
UNION ALL
SELECT 'convert_supplements', count(*)
FROM invoice_extras x JOIN invoices i ON i.invoice_id = x.invoice_id WHERE i.currency = 'EUR'
UNION ALL
SELECT 'convert_invoices', count(*) FROM invoices WHERE currency = 'EUR'
UNION ALL
SELECT 'convert_telephones', count(*)
FROM (SELECT DISTINCT * FROM phones) ph
JOIN parties p ON p.data_id = ph.owner_id AND p.kind IN ('KLA', 'CON', 'GEB')
UNION ALL
SELECT 'convert_emails', count(email) + count(email2) FROM parties
UNION ALL
SELECT 'convert_employees', count(*) FROM staff
