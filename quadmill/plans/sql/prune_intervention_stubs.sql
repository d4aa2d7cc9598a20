-- Intervention links of repair cases: every repair job is converted, so every link is dropped.
SELECT 'IR-' || CAST(intervention_id AS VARCHAR) AS case_identifier, intervention_id, false AS kept
FROM interventions
