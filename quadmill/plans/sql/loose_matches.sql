-- Values that equal a known one only after lower-casing and cutting trailing spaces.
WITH names AS (SELECT DISTINCT first_name AS known FROM staff WHERE first_name IS NOT NULL),
known AS (
    SELECT f AS field, 'EUR' AS known FROM (VALUES ('offers.offer_currency'), ('offers.order_currency'), ('invoices.currency')) t(f)
    UNION ALL SELECT 'invoice_extras.unit_code', u FROM (VALUES ('PIECE'), ('M'), ('M2'), ('PAIR'), ('NONE')) t(u)
    UNION ALL SELECT 'parties.kind', k FROM (VALUES ('KLA'), ('CON'), ('GEB')) t(k)
    UNION ALL SELECT f, known FROM names, (VALUES ('requests.visitor'), ('requests.clerk'), ('invoices.worked_by')) t(f)
),
used AS (
    SELECT 'offers.offer_currency' AS field, offer_currency AS value FROM offers
    UNION ALL SELECT 'offers.order_currency', order_currency FROM offers
    UNION ALL SELECT 'invoices.currency', currency FROM invoices
    UNION ALL SELECT 'invoice_extras.unit_code', unit_code FROM invoice_extras
    UNION ALL SELECT 'parties.kind', kind FROM parties
    UNION ALL SELECT 'requests.visitor', visitor FROM requests
    UNION ALL SELECT 'requests.clerk', clerk FROM requests
    UNION ALL SELECT 'invoices.worked_by', unnest(worked_by) FROM invoices
),
counted AS (SELECT field, value, count(*) AS occurrences FROM used WHERE value IS NOT NULL GROUP BY field, value)
SELECT c.field, c.value, list(DISTINCT k.known ORDER BY k.known) AS matches, c.occurrences
FROM counted c JOIN known k ON k.field = c.field AND lower(rtrim(k.known, ' ')) = lower(rtrim(c.value, ' '))
GROUP BY c.field, c.value, c.occurrences
HAVING NOT bool_or(k.known = c.value)
