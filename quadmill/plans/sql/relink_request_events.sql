-- Site-visit events, one row per visit (a visit matching two customers gives two
-- events with the same status): moved to the request
-- when the request was converted (after the cut-off).
SELECT DISTINCT
    r.visit_id,
    r.request_id,
    coalesce(r.requested_at > TIMESTAMP '2000-01-01 00:00:00', false) AS relinked
FROM requests r
JOIN parties c ON c.kind = 'KLA' AND c.number = r.visit_customer_number
WHERE r.has_visit AND r.visit_at IS NOT NULL
