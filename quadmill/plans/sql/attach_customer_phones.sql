-- Phones of customer parties, given to every customer card with the owner's number.
SELECT k.data_id, ph.area_code, ph.number, ph.type_id
FROM (SELECT DISTINCT * FROM phones) ph
JOIN parties o ON o.data_id = ph.owner_id AND o.kind = 'KLA'
JOIN parties k ON k.kind = 'KLA' AND k.number = o.number
