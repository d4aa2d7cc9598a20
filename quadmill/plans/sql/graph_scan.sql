-- Distinct identifier and part statements of the business graph.
SELECT DISTINCT g, s, p, o, o_kind, dt, lang
FROM stored_quads
WHERE g = 'http://crm.example/graphs/business'
  AND p IN ('http://purl.org/dc/terms/identifier', 'https://data.vlaanderen.be/ns/dossier#Dossier.bestaatUit')
