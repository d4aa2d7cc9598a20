-- Order links of request cases after stub pruning: dropped when the offer was ordered.
SELECT DISTINCT
    'AD-' || CAST(r.request_id AS VARCHAR) AS case_identifier,
    o.offer_id AS order_id,
    NOT coalesce(o.ordered, false) AS kept
FROM requests r
JOIN offers o ON o.request_id = r.request_id AND o.offer_currency = 'EUR'
WHERE o.ordered
