-- Cases joined by origins over any number of steps, each with the lowest identifier it can reach.
WITH RECURSIVE links AS (
    SELECT 'AD-' || r.request_id AS a, 'IR-' || v.intervention_id AS b
    FROM requests r JOIN interventions v ON r.origin_intervention_id = v.intervention_id
    UNION
    SELECT 'AD-' || r.request_id, 'IR-' || v.intervention_id
    FROM interventions v
    JOIN offers o ON v.origin_order_id = o.offer_id AND o.ordered AND o.offer_currency = 'EUR'
    JOIN requests r ON r.request_id = o.request_id
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT 'AD-' || request_id AS a, 'AD-' || request_id AS b FROM requests
    UNION
    SELECT 'IR-' || intervention_id, 'IR-' || intervention_id FROM interventions
    UNION
    SELECT reached.a, both_ways.b FROM reached JOIN both_ways ON reached.b = both_ways.a
)
SELECT a AS case_identifier, min(b) AS trail, count(*) AS cases FROM reached GROUP BY a
