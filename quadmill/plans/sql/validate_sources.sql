-- Failing rows per table and check: repeated keys (every row of a repeated key),
-- foreign ids without a parent, and currencies other than exactly 'EUR'.
SELECT 'parties' AS "table", 'duplicate key' AS "check", (SELECT count(*) FROM parties WHERE data_id IN (SELECT data_id FROM parties GROUP BY data_id HAVING count(*) > 1)) AS failing
UNION ALL
SELECT 'phones', 'orphan reference', (SELECT count(*) FROM phones x WHERE (x.owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parties WHERE parties.data_id = x.owner_id)))
UNION ALL
SELECT 'requests' AS "table", 'duplicate key' AS "check", (SELECT count(*) FROM requests WHERE request_id IN (SELECT request_id FROM requests GROUP BY request_id HAVING count(*) > 1)) AS failing
UNION ALL
SELECT 'offers' AS "table", 'duplicate key' AS "check", (SELECT count(*) FROM offers WHERE offer_id IN (SELECT offer_id FROM offers GROUP BY offer_id HAVING count(*) > 1)) AS failing
UNION ALL
SELECT 'offers', 'orphan reference', (SELECT count(*) FROM offers x WHERE (x.request_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM requests WHERE requests.request_id = x.request_id)))
UNION ALL
SELECT 'offers', 'non-EUR currency', (SELECT count(*) FROM offers WHERE offer_currency IS DISTINCT FROM 'EUR')
UNION ALL
SELECT 'offer_lines' AS "table", 'duplicate key' AS "check", (SELECT count(*) FROM offer_lines WHERE line_id IN (SELECT line_id FROM offer_lines GROUP BY line_id HAVING count(*) > 1)) AS failing
UNION ALL
SELECT 'offer_lines', 'orphan reference', (SELECT count(*) FROM offer_lines x WHERE (x.offer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM offers WHERE offers.offer_id = x.offer_id)))
UNION ALL
SELECT 'offer_lines', 'non-EUR currency', (SELECT count(*) FROM offer_lines WHERE currency IS DISTINCT FROM 'EUR')
UNION ALL
SELECT 'invoices' AS "table", 'duplicate key' AS "check", (SELECT count(*) FROM invoices WHERE invoice_id IN (SELECT invoice_id FROM invoices GROUP BY invoice_id HAVING count(*) > 1)) AS failing
UNION ALL
SELECT 'invoices', 'orphan reference', (SELECT count(*) FROM invoices x WHERE (x.offer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM offers WHERE offers.offer_id = x.offer_id)))
UNION ALL
SELECT 'invoices', 'non-EUR currency', (SELECT count(*) FROM invoices WHERE currency IS DISTINCT FROM 'EUR')
UNION ALL
SELECT 'invoice_lines' AS "table", 'duplicate key' AS "check", (SELECT count(*) FROM invoice_lines WHERE line_id IN (SELECT line_id FROM invoice_lines GROUP BY line_id HAVING count(*) > 1)) AS failing
UNION ALL
SELECT 'invoice_lines', 'orphan reference', (SELECT count(*) FROM invoice_lines x WHERE (x.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices WHERE invoices.invoice_id = x.invoice_id)) OR (x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM offers WHERE offers.offer_id = x.order_id)))
UNION ALL
SELECT 'invoice_lines', 'non-EUR currency', (SELECT count(*) FROM invoice_lines WHERE currency IS DISTINCT FROM 'EUR')
UNION ALL
SELECT 'deposits' AS "table", 'duplicate key' AS "check", (SELECT count(*) FROM deposits WHERE deposit_id IN (SELECT deposit_id FROM deposits GROUP BY deposit_id HAVING count(*) > 1)) AS failing
UNION ALL
SELECT 'deposits', 'orphan reference', (SELECT count(*) FROM deposits x WHERE (x.offer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM offers WHERE offers.offer_id = x.offer_id)))
