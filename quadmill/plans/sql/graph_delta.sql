-- Statements found in only one of two runs.
SELECT 'delete' AS change, * FROM (SELECT g, s, p, o, o_kind, dt, lang FROM stored_quads EXCEPT SELECT g, s, p, o, o_kind, dt, lang FROM rerun_quads)
UNION ALL
SELECT 'insert' AS change, * FROM (SELECT g, s, p, o, o_kind, dt, lang FROM rerun_quads EXCEPT SELECT g, s, p, o, o_kind, dt, lang FROM stored_quads)
