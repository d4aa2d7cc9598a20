-- Offer links of request cases after stub pruning: a link is dropped once an
-- offer with that id exists, since every offer is converted as a part.
SELECT DISTINCT
    'AD-' || CAST(r.request_id AS VARCHAR) AS case_identifier,
    o.offer_id,
    NOT EXISTS (SELECT 1 FROM offers x WHERE x.offer_id = o.offer_id) AS kept
FROM requests r
JOIN offers o ON o.request_id = r.request_id AND o.offer_currency = 'EUR'
