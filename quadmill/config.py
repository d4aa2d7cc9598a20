"""Run configuration: IRI roots, graphs, vocabularies, code lists and fixed concepts.

Everything that names a place in the target knowledge graph lives here, so the
conversion jobs only ever refer to ``cfg.<name>``.  A migration run uses one
``MigrationConfig``; changing the base IRI or the graphs re-targets every job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Public RDF vocabularies used by the target data model.
DCT = "http://purl.org/dc/terms/"
SCHEMA = "http://schema.org/"
PROV = "http://www.w3.org/ns/prov#"
VCARD = "http://www.w3.org/2006/vcard/ns#"
NCAL = "http://www.semanticdesktop.org/ontologies/2007/04/02/ncal#"
FOAF = "http://xmlns.com/foaf/0.1/"
FRAPO = "http://purl.org/cerif/frapo/"
PERSON = "http://www.w3.org/ns/person#"
DOSSIER = "https://data.vlaanderen.be/ns/dossier#"
INV = "https://purl.org/p2p-o/invoice#"
DOC = "https://purl.org/p2p-o/document#"
P2PRICE = "https://purl.org/p2p-o/price#"
SKOS = "http://www.w3.org/2004/02/skos/core#"
TMO = "http://www.semanticdesktop.org/ontologies/2008/05/20/tmo#"
OWL = "http://www.w3.org/2002/07/owl#"
ADMS = "http://www.w3.org/ns/adms#"
NCO = "http://www.semanticdesktop.org/ontologies/2007/03/22/nco#"
GEBOUW = "https://data.vlaanderen.be/ns/gebouw#"
GENERIEK = "https://data.vlaanderen.be/ns/generiek#"
MU = "http://mu.semte.ch/vocabularies/core/"
EXT = "http://mu.semte.ch/vocabularies/ext/"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
XSD = "http://www.w3.org/2001/XMLSchema#"

# Literal datatypes.
XSD_STRING = XSD + "string"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_DATE = XSD + "date"
XSD_DATETIME = XSD + "dateTime"
RDF_LANGSTRING = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"
BOOLEAN_DT = "http://mu.semte.ch/vocabularies/typed-literals/boolean"

# Case membership predicate.
PART = DOSSIER + "Dossier.bestaatUit"

# Identifiers of the fixed concepts of the target application; each becomes
# ``{base}/{kind}/{id}``.  They must equal the concepts the application knows.
CONCEPT_IDS = {
    "cancellation_activity": ("concepts", "5b0eb3d6-bbfb-449a-88c1-ec23ae341dca"),
    "status_cancelled": ("concepts", "2ffb1b3c-7932-4369-98ac-37539efd2cbe"),
    "status_ongoing": ("concepts", "2fb2bd3f-1df3-4c45-94a0-69a6af2ab735"),
    "delivery_deliver": ("concepts", "e8ac5c18-628f-435a-ac36-3c6704c3ff19"),
    "delivery_install": ("concepts", "89db0214-65d1-444d-9c19-a0e772113b8a"),
    "delivery_pickup": ("concepts", "d6ed14a0-ff4d-4ee0-8b61-9ccc57155ba3"),
    "employee_technician": ("employee-types", "18734ab3-b8c4-428c-aca3-beb4d8e0e0ea"),
    "employee_administrative": ("employee-types", "4d6b2df9-e878-4b03-8d3d-801932c8b7f2"),
    "scheme_way_of_entry": ("concept-scheme", "9d8087db-4307-4f6d-82f3-a414a5cb2076"),
    "scheme_honorific": ("concept-scheme", "e3297128-117c-4a73-bed1-08a797554897"),
    "calendar_visits": ("calendars", "88e92b1b-c3e2-4a2e-a7a4-d34aee6c7746"),
    "calendar_planning": ("calendars", "0147d534-d7c2-49dc-bd8f-bb6951664017"),
}

# Language id of a party or invoice -> language tag of labels (3 has no tag; 4 is
# the legacy tag 'du', not 'de').
LANGUAGE_TAGS = {1: "nl", 2: "fr", 4: "du", 5: "en"}

# Product units: code -> (Dutch label, French label, separator after the quantity).
PRODUCT_UNITS = {
    "NONE": ("", "", ""),
    "PIECE": ("stuk(s)", "pièce(s)", " "),
    "M": ("m", "m", ""),
    "M2": ("m²", "m²", ""),
    "PAIR": ("paar", "paire(s)", " "),
}

# Honorific labels of the code-list graph: id -> {language tag: label}.  The
# legacy export ships no labels, so none are seeded unless a run supplies them.
DEFAULT_HONORIFICS: dict[int, dict[str, str]] = {}


@dataclass(frozen=True)
class MigrationConfig:
    """Where and how a migration writes its graph.

    ``base`` is the root of every minted IRI, ``graph`` the business graph,
    ``public_graph`` the code-list graph and ``app_url`` the root of the
    application links put on calendar events.
    """

    base: str = "http://data.example.org"
    graph: str = "http://mu.semte.ch/graphs/business"
    public_graph: str = "http://mu.semte.ch/graphs/public"
    app_url: str = "https://app.example.org"
    namespace: str = "v1"
    vat_rate_ids: tuple[int, ...] = tuple(range(0, 8))
    language_ids: tuple[int, ...] = (1, 2, 3, 4, 5)
    way_of_entry_ids: tuple[int, ...] = tuple(range(1, 7))
    country_ids: tuple[int, ...] = (21, 57, 73, 150)
    honorifics: dict = field(default_factory=lambda: dict(DEFAULT_HONORIFICS))
    request_cutoff: str = "2000-01-01 00:00:00"
    employee_end: str = "2022-10-01 00:00:00"
    identifier_rows_per_file: int = 10000

    def iri(self, resource: str) -> str:
        """Prefix of the IRIs of one resource kind, e.g. ``{base}/invoices/``."""
        return f"{self.base}/{resource}/"

    @property
    def crm(self) -> str:
        return f"{self.base}/vocabularies/crm/"

    @property
    def pricing(self) -> str:
        return f"{self.base}/vocabularies/pricing/"

    def concept(self, name: str) -> str:
        kind, ident = CONCEPT_IDS[name]
        return f"{self.base}/{kind}/{ident}"
