-- For each EUR invoice with a buyer number: the lowest cleaned phone number of
-- the customer parties carrying that number.
WITH phone AS (
    SELECT DISTINCT owner_id, regexp_replace(coalesce(area_code, '') || coalesce(number, ''), '[^0-9]', '', 'g') AS value
    FROM phones
),
buyer_phone AS (
    SELECT pa.number AS customer_number, min(ph.value) AS phone
    FROM parties pa
    JOIN phone ph ON ph.owner_id = pa.data_id
    WHERE pa.kind = 'KLA'
    GROUP BY pa.number
)
SELECT i.invoice_id, i.customer_number, b.phone
FROM invoices i
LEFT JOIN buyer_phone b ON b.customer_number = i.customer_number
WHERE i.currency = 'EUR' AND i.customer_number IS NOT NULL
