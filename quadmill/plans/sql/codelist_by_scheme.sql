-- Concepts of the ways-of-entry scheme in the public graph, the lowest IRI per id.
WITH q AS (SELECT * FROM stored_quads WHERE g = 'http://crm.example/graphs/public')
SELECT i.o AS id, min(i.s) AS iri
FROM q i
WHERE i.p = 'http://purl.org/dc/terms/identifier'
  AND i.s IN (SELECT s FROM q WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind = 'iri'
              AND o = 'http://www.w3.org/2004/02/skos/core#Concept')
  AND i.s IN (SELECT s FROM q WHERE p = 'http://www.w3.org/2004/02/skos/core#inScheme' AND o_kind = 'iri'
              AND o = 'http://crm.example/concept-schemes/ways-of-entry')
GROUP BY i.o
