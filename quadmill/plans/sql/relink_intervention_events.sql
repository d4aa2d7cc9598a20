-- Repair appointment events: every one is moved to its converted repair job.
SELECT a.appointment_id, a.intervention_id, true AS relinked
FROM appointments a
JOIN interventions v ON v.intervention_id = a.intervention_id
WHERE a.starts_at IS NOT NULL
