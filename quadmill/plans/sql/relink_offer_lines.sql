-- Offer lines with an offer id: relinked to the converted offer when it exists.
SELECT
    l.line_id,
    l.offer_id,
    EXISTS (SELECT 1 FROM offers o WHERE o.offer_id = l.offer_id) AS relinked
FROM offer_lines l
WHERE l.offer_id IS NOT NULL
