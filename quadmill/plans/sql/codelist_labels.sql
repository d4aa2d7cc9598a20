-- Lowest label of each honorific in every language that parties use, and how many parties use it.
WITH q AS (SELECT * FROM stored_quads WHERE g = 'http://crm.example/graphs/public'),
honorifics AS (
    SELECT s FROM q WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o = 'http://www.w3.org/2004/02/skos/core#Concept'
    INTERSECT
    SELECT s FROM q WHERE p = 'http://www.w3.org/2004/02/skos/core#inScheme' AND o = 'http://crm.example/concept-schemes/honorifics'
),
used AS (
    SELECT honorific_id, CASE language_id WHEN 1 THEN 'nl' WHEN 2 THEN 'fr' WHEN 4 THEN 'du' WHEN 5 THEN 'en' END AS lang,
           count(*) AS parties
    FROM parties WHERE honorific_id IS NOT NULL GROUP BY ALL
)
SELECT u.honorific_id, u.lang,
       (SELECT min(l.o) FROM q i JOIN q l ON l.s = i.s
        WHERE i.s IN (SELECT s FROM honorifics) AND i.p = 'http://purl.org/dc/terms/identifier'
          AND l.p = 'http://www.w3.org/2004/02/skos/core#prefLabel'
          AND i.o = CAST(u.honorific_id AS VARCHAR) AND l.lang = u.lang) AS label,
       u.parties
FROM used u
