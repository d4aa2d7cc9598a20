-- Distinct phone rows of known customers, contacts and buildings, with the
-- number cleaned to digits and the fax flag from phone type 2.
SELECT
    ph.owner_id,
    CASE pa.kind WHEN 'KLA' THEN 'customer' WHEN 'CON' THEN 'contact' WHEN 'GEB' THEN 'building' END AS owner_kind,
    regexp_replace(coalesce(ph.area_code, '') || coalesce(ph.number, ''), '[^0-9]', '', 'g') AS value,
    coalesce(ph.seq, 1) AS position,
    ph.memo AS note,
    coalesce(ph.type_id = 2, false) AS fax,
    ph.country_id,
    ph.area_code,
    ph.number,
    ph.type_id
FROM (SELECT DISTINCT * FROM phones) ph
JOIN parties pa ON pa.data_id = ph.owner_id
WHERE pa.kind IN ('KLA', 'CON', 'GEB')
