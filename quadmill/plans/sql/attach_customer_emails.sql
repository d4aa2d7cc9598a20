-- E-mail addresses of customer parties, given to every customer card with the owner's number.
WITH addresses AS (
    SELECT number, 1 AS slot, email AS address FROM parties WHERE kind = 'KLA' AND email IS NOT NULL
    UNION ALL
    SELECT number, 2 AS slot, email2 AS address FROM parties WHERE kind = 'KLA' AND email2 IS NOT NULL
)
SELECT k.data_id, a.slot, 'mailto:' || regexp_replace(a.address, '[ \t\n\r\f\v]', '', 'g') AS value
FROM addresses a
JOIN parties k ON k.kind = 'KLA' AND k.number = a.number
