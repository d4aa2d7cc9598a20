-- Converted requests that came from a repair job: relinked when that job exists.
SELECT
    r.request_id,
    r.origin_intervention_id,
    EXISTS (SELECT 1 FROM interventions v WHERE v.intervention_id = r.origin_intervention_id) AS relinked
FROM requests r
WHERE r.requested_at > TIMESTAMP '2000-01-01 00:00:00' AND r.origin_intervention_id IS NOT NULL
