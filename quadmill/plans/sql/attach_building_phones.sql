-- Phones of building parties, given to the building entity with the owner's row key.
SELECT o.data_id, ph.area_code, ph.number, ph.type_id
FROM (SELECT DISTINCT * FROM phones) ph
JOIN parties o ON o.data_id = ph.owner_id AND o.kind = 'GEB'
