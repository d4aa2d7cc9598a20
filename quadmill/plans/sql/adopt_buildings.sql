-- Links from customer cards to the buildings whose parent number is the customer's number.
SELECT DISTINCT k.data_id AS customer_data_id, p.data_id AS building_data_id
FROM parties p
JOIN parties k ON k.kind = 'KLA' AND k.number = p.parent_number
WHERE p.kind = 'GEB'
