-- Described files of each case with its customer's number, all six statements in one graph.
SELECT DISTINCT f.g AS graph, f.s AS case_iri, i.o AS case_id, c.o AS customer_iri, u.o AS uid, u.dt AS uid_type, f.o AS file_iri
FROM stored_quads t
JOIN stored_quads i ON i.g = t.g AND i.s = t.s AND i.p = 'http://purl.org/dc/terms/identifier'
JOIN stored_quads c ON c.g = t.g AND c.s = t.s AND c.p = 'http://schema.org/customer' AND c.o_kind = 'iri'
JOIN stored_quads u ON u.g = t.g AND u.s = c.o AND u.p = 'http://www.w3.org/2006/vcard/ns#hasUID'
JOIN stored_quads f ON f.g = t.g AND f.s = t.s AND f.p = 'https://data.vlaanderen.be/ns/dossier#Dossier.bestaatUit' AND f.o_kind = 'iri'
JOIN stored_quads d ON d.g = t.g AND d.s = f.o AND d.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
    AND d.o_kind = 'iri' AND d.o = 'http://schema.org/DigitalDocument'
WHERE t.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND t.o_kind = 'iri'
  AND t.o = 'https://data.vlaanderen.be/ns/dossier#Dossier'
