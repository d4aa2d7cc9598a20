-- Up to two e-mail addresses per party as mailto IRIs with all whitespace removed.
WITH slots AS (
    SELECT data_id, kind, number, 1 AS slot, email AS address FROM parties WHERE email IS NOT NULL
    UNION ALL
    SELECT data_id, kind, number, 2 AS slot, email2 AS address FROM parties WHERE email2 IS NOT NULL
)
SELECT
    data_id,
    slot,
    'mailto:' || regexp_replace(address, '[ \t\n\r\f\v]', '', 'g') AS value,
    CASE kind WHEN 'KLA' THEN 'customer' WHEN 'CON' THEN 'contact' WHEN 'GEB' THEN 'building' END AS owner_kind,
    CASE WHEN kind = 'KLA' THEN number ELSE data_id END AS owner_number,
    CAST(number AS VARCHAR) AS uid
FROM slots
