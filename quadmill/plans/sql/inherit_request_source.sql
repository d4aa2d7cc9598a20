-- Sources that converted requests inherit from the EUR offers of their case.
SELECT DISTINCT
    r.request_id,
    CASE WHEN o.offer_amount IS NOT NULL THEN 'Access' ELSE 'RKB' END AS source
FROM requests r
JOIN offers o ON o.request_id = r.request_id AND o.offer_currency = 'EUR'
WHERE r.requested_at > TIMESTAMP '2000-01-01 00:00:00'
