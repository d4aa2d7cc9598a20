-- Values that could not be converted: unknown VAT ids on offer and invoice lines
-- (one per line id) and non-empty order dates that are not day-first dates.
WITH lines AS (
    SELECT line_id, invoice_id, amount, vat_rate_id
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
),
order_dates AS (
    SELECT offer_id, field, raw,
           regexp_extract(raw, '^([0-9]{1,2})([/-])([0-9]{1,2})([/-])([0-9]{2}|[0-9]{4})$',
                          ['d', 's1', 'm', 's2', 'y']) AS x
    FROM (
        SELECT offer_id, 'expected_date' AS field, expected_date AS raw FROM offers WHERE ordered
        UNION ALL SELECT offer_id, 'required_date', required_date FROM offers WHERE ordered
        UNION ALL SELECT offer_id, 'fixed_date', fixed_date FROM offers WHERE ordered
    )
    WHERE raw IS NOT NULL
)
SELECT 'convert_offer_lines' AS job, line_id AS key, 'vat_rate_id' AS field,
       CAST(vat_rate_id AS VARCHAR) AS value, 'unknown code' AS reason
FROM offer_lines
WHERE vat_rate_id IS NOT NULL AND vat_rate_id NOT BETWEEN 0 AND 7
UNION ALL
SELECT 'convert_invoice_lines', line_id, 'vat_rate_id', CAST(vat_rate_id AS VARCHAR), 'unknown code'
FROM lines
WHERE vat_rate_id IS NOT NULL AND vat_rate_id NOT BETWEEN 0 AND 7
UNION ALL
SELECT 'convert_offers_orders', offer_id, field, raw, 'bad date'
FROM order_dates
WHERE (CASE WHEN x.d <> '' AND x.s1 = x.s2 THEN
            TRY_CAST(
                CASE
                    WHEN length(x.y) = 4 THEN x.y
                    WHEN TRY_CAST(x.y AS INTEGER) >= 69 THEN '19' || x.y
                    ELSE '20' || x.y
                END || '-' || lpad(x.m, 2, '0') || '-' || lpad(x.d, 2, '0') AS DATE)
        END) IS NULL
