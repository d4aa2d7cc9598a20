-- Customer number to row key crosswalk, with the number as text.
SELECT data_id, number, CAST(number AS VARCHAR) AS uid
FROM parties
WHERE kind = 'KLA'
