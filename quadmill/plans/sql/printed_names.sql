-- Full names with the lowest honorific label in the party's own language.
WITH q AS (SELECT * FROM stored_quads WHERE g = 'http://crm.example/graphs/public'),
labels AS (
    SELECT i.o AS id, l.lang, min(l.o) AS honorific
    FROM q i JOIN q l ON l.s = i.s AND l.p = 'http://www.w3.org/2004/02/skos/core#prefLabel'
    WHERE i.p = 'http://purl.org/dc/terms/identifier'
      AND i.s IN (SELECT s FROM q WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind = 'iri'
                  AND o = 'http://www.w3.org/2004/02/skos/core#Concept')
      AND i.s IN (SELECT s FROM q WHERE p = 'http://www.w3.org/2004/02/skos/core#inScheme' AND o_kind = 'iri'
                  AND o = 'http://crm.example/concept-schemes/honorifics')
    GROUP BY i.o, l.lang
),
tagged AS (
    SELECT *, CASE language_id WHEN 1 THEN 'nl' WHEN 2 THEN 'fr' WHEN 4 THEN 'du' WHEN 5 THEN 'en' END AS language FROM parties
)
SELECT p.data_id, p.language, l.honorific,
       CASE WHEN p.print_before THEN concat_ws(' ', l.honorific, p.prefix, p.name, p.suffix)
            ELSE concat_ws(' ', p.prefix, p.name, p.suffix, l.honorific) END AS full_name
FROM tagged p LEFT JOIN labels l ON l.id = CAST(p.honorific_id AS VARCHAR) AND l.lang = p.language
