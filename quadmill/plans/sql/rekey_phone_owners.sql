-- Distinct phone rows of customer parties, re-keyed to the owner's customer number.
SELECT ph.owner_id, ph.area_code, ph.number, ph.type_id, o.number AS customer_number
FROM (SELECT DISTINCT * FROM phones) ph
JOIN parties o ON o.data_id = ph.owner_id AND o.kind = 'KLA'
