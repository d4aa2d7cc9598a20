-- Links to resources that have no type in any graph.
WITH made AS (
    SELECT DISTINCT s FROM stored_quads WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
),
links AS (
    SELECT DISTINCT g, s, p, o, o_kind, dt, lang
    FROM stored_quads
    WHERE o_kind = 'iri' AND starts_with(o, 'http://crm.example/')
      AND p <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
)
SELECT g AS graph, p AS predicate, split_part(substr(o, 20), '/', 1) AS resource, count(*) AS links, count(DISTINCT o) AS stubs
FROM links
WHERE o NOT IN (SELECT s FROM made)
GROUP BY ALL
