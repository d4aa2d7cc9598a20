-- Supplement quantity text (localized, half to even) and unit label in the
-- buyer's language, for every supplement with an invoice.
SELECT
    x.extra_id,
    CASE
        WHEN x.quantity IS NULL OR x.quantity <= 0 THEN ''
        WHEN x.quantity = floor(x.quantity) THEN CAST(CAST(x.quantity AS BIGINT) AS VARCHAR)
        ELSE translate(format('{:,.2f}', x.quantity), ',.', ' ,')
    END AS qty_text,
    CASE
        WHEN x.unit_code = 'PIECE' THEN CASE WHEN i.buyer_language_id = 2 THEN 'pièce(s)' ELSE 'stuk(s)' END
        WHEN x.unit_code = 'M' THEN 'm'
        WHEN x.unit_code = 'M2' THEN 'm²'
        WHEN x.unit_code = 'PAIR' THEN CASE WHEN i.buyer_language_id = 2 THEN 'paire(s)' ELSE 'paar' END
        ELSE ''
    END AS unit,
    coalesce(x.unit_code IN ('PIECE', 'M', 'M2', 'PAIR', 'NONE'), false) AS known_unit
FROM invoice_extras x
JOIN invoices i ON i.invoice_id = x.invoice_id
