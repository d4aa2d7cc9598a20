-- E-mail addresses of building parties, given to the building entity.
SELECT data_id, slot, 'mailto:' || regexp_replace(address, '[ \t\n\r\f\v]', '', 'g') AS value
FROM (
    SELECT data_id, 1 AS slot, email AS address FROM parties WHERE kind = 'GEB' AND email IS NOT NULL
    UNION ALL
    SELECT data_id, 2 AS slot, email2 AS address FROM parties WHERE kind = 'GEB' AND email2 IS NOT NULL
)
