-- Entities whose values break a rule on their number or type.
WITH q AS (SELECT DISTINCT * FROM stored_quads),
rules(cls, p, least, kind, dt) AS (VALUES
    ('https://data.vlaanderen.be/ns/dossier#Dossier', 'http://purl.org/dc/terms/identifier', 1, 'literal', 'http://www.w3.org/2001/XMLSchema#string'),
    ('https://data.vlaanderen.be/ns/dossier#Dossier', 'http://schema.org/customer', 0, 'iri', ''),
    ('http://www.w3.org/2006/vcard/ns#VCard', 'http://www.w3.org/2006/vcard/ns#hasUID', 1, 'literal', 'http://www.w3.org/2001/XMLSchema#integer')),
held AS (
    SELECT e.g, e.s, r.p, r.least, count(v.s) AS found,
           count(*) FILTER (v.s IS NOT NULL AND NOT (v.o_kind = r.kind AND (r.kind = 'iri' OR v.dt = r.dt))) AS wrong
    FROM q e
    JOIN rules r ON e.o = r.cls AND e.o_kind = 'iri' AND e.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
    LEFT JOIN q v ON v.g = e.g AND v.s = e.s AND v.p = r.p
    GROUP BY e.g, e.s, r.p, r.least
)
SELECT g AS graph, s AS entity, p AS predicate, 'missing' AS problem, found FROM held WHERE found < least
UNION ALL SELECT g, s, p, 'several', found FROM held WHERE found > 1
UNION ALL SELECT g, s, p, 'wrong type', found FROM held WHERE wrong > 0
