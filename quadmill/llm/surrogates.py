"""Surrogates for personal data: every entity is replaced by a made-up one of the same form.

Replacements come from a keyed permutation of all values of one form: digits
stay digits, vowels vowels, and letters keep their case and script.  One value
has one surrogate, in every document and on every executor, and two values never
share one, so distinctness and coreference hold without a table of entities.
Listed given names are permuted among names of the same gender and script.  No
value stands for itself, unless no other has its form.

A person is found by a title or by a listed given name before another name.
Each word of the name is replaced wherever else the same text uses it.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill.llm.text import read_table

# Fixed so that runs agree; pass a secret of your own where surrogates must not be traceable.
KEY = b"surrogates"

ALPHABETS = [
    "0123456789",
    *[
        form
        for letters in (
            "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñýÿ", "ąęėěőűůų", "ćčďđłńňřśšťźžż",
            "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
        )
        for form in (letters, letters.upper())
        if len(set(form)) == len(letters)
    ],
    "王李张刘陈杨赵黄周吴徐孙胡朱高林何郭马罗明华伟芳娜敏静丽强磊军洋勇艳杰娟涛超秀兰小玉红建国平文志",
]
PLACE = {c: (alphabet, i) for alphabet in ALPHABETS for i, c in enumerate(alphabet)}

GIVEN_NAMES = {
    ("male", "latin"): """James John Robert Peter Thomas Paul William David Michael Richard Daniel Kevin Hans Jürgen Stefan Klaus
        Wolfgang Andreas Pierre Louis Jean François José Carlos Miguel Juan Antonio Luis""".split(),
    ("female", "latin"): """Mary Anna Linda Susan Emma Laura Patricia Jennifer Elizabeth Barbara Julia Petra Sabine Monika Ursula
        Karin Marie Claire Sophie Isabelle Nathalie María Carmen Lucía Elena Isabel""".split(),
    ("male", "cyrillic"): "Иван Пётр Сергей Алексей Дмитрий Николай Михаил Андрей".split(),
    ("female", "cyrillic"): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана".split(),
}
GENDER = {name: (gender, names) for (gender, _), names in GIVEN_NAMES.items() for name in names}
TITLES = r"Mr\.?|Herrn?|Monsieur|Señor|Sr\.|Господин|Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme|Señora|Sra\.|Госпожа"

# A capital, or a letter of a script without capitals.
CAPITAL = rf"[^\W\d_a-z{''.join(c for c in map(chr, range(0xAA, 0x2000)) if c.islower())}]"
NAME = rf"\b{CAPITAL}(?:['’]{CAPITAL})?[^\W\d_]+(?:-{CAPITAL}[^\W\d_]+)*"
NAMES = re.compile(NAME)

# The first kind that fits wins; the group ``v`` is what gets replaced, or else the whole match.
KINDS = {
    "secret": r"""(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s*[=:]\s*["']?(?P<secret_v>[\w+/=-]{8,})""",
    "email": r"(?<![\w.+-])[\w.+-]+@[^\W_](?:[\w-]*[^\W_])?(?:\.[^\W_](?:[\w-]*[^\W_])?)+",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    "phone": r"(?<!\w)(?:(?:\+\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{1,5})|\(\d{2,5}\)|\d{3}(?=-))(?:[ .-]?\d{2,}){2,5}"
    r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{5,8}|\d{3}(?: \d{3} |\.\d{3}\.)\d{4})(?!\w)",
    "person": rf"\b(?:(?:{TITLES})\s+|(?=(?:{'|'.join(GENDER)}) {NAME}))(?P<person_v>{NAME}(?: {NAME})?)",
}
# What a text must hold for a kind to occur in it; other kinds aren't searched for.
NEEDS = {
    "secret": re.compile(r"[=:]"),
    "email": re.compile("@"),
    "person": re.compile(rf"\b(?:{TITLES}|{'|'.join(GENDER)})\s"),
}
DIGITS = re.compile(r"\d")
# Characters permuted as one number; longer values go piece by piece.
PIECE = 64


@cache
def entity_pattern(kinds: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(f"(?P<{kind}>{KINDS[kind]})" for kind in kinds))


def entities_in(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each entity, in text order."""
    kinds = tuple(kind for kind in KINDS if NEEDS.get(kind, DIGITS).search(text))
    found, people = [], set()
    for m in entity_pattern(kinds).finditer(text) if kinds else ():
        kind = m.lastgroup.removesuffix("_v")
        if kind == "person":
            people.update(m["person_v"].split(" "))
        else:
            found.append((kind, *m.span(f"{kind}_v" if f"{kind}_v" in m.re.groupindex else kind)))
    if not people:
        return found
    found += [(GENDER.get(m[0], ["name"])[0], *m.span()) for m in NAMES.finditer(text) if m[0] in people]
    apart, at = [], 0
    for entity in sorted(found, key=lambda e: (e[1], -e[2])):
        if entity[1] >= at:  # a name inside an e-mail address is part of that
            apart.append(entity)
            at = entity[2]
    return apart


def shuffled(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1, or its inverse (Feistel rounds, repeated until the value is in range)."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8

    def mix(i: int, part: int) -> int:
        seed = key + b"%d,%d," % (i, half) + part.to_bytes(width, "little")
        return int.from_bytes(hashlib.shake_256(seed).digest(width), "little") & mask

    while True:
        left, right = value >> half, value & mask
        for i in range(6):
            left, right = (right ^ mix(5 - i, left), left) if back else (right, left ^ mix(i, right))
        value = left << half | right
        if value < size:
            return value


def permute(value: int, size: int, key: bytes) -> int:
    """The next value in a keyed ring of 0 .. size - 1: one to one, and never the value itself if there are others."""
    return shuffled((shuffled(value, size, key) + 1) % size, size, key, back=True)


@lru_cache(maxsize=100_000)
def place_of(c: str) -> tuple[str, int] | None:
    """The characters that may stand for ``c``, and its place among them; None for one that stays.

    Letters outside the alphabets above change within their script's part of a row of 256 code points.
    """
    if c in PLACE or not c.isalpha():
        return PLACE.get(c)
    sort = lambda x: (unicodedata.category(x), unicodedata.name(x, "").split(" ")[0])
    row = ord(c) & ~0xFF
    alike = [x for x in map(chr, range(row, row + 256)) if x.isalpha() and x not in PLACE and sort(x) == sort(c)]
    return "".join(alike), alike.index(c)


def same_form(text: str, key: bytes, place=place_of) -> str:
    """Another text with the same form; different texts of one form get different ones."""
    out = []
    for at in range(0, len(text), PIECE):
        piece = text[at : at + PIECE]
        places = [place(c) for c in piece]
        value, size = 0, 1
        for alphabet, i in filter(None, places):
            value, size = value * len(alphabet) + i, size * len(alphabet)
        changed, new = permute(value, size, key), []
        for c, found in zip(reversed(piece), reversed(places)):
            if found:
                changed, i = divmod(changed, len(found[0]))
                c = found[0][i]
            new.append(c)
        out += reversed(new)
        key = hashlib.blake2b(piece.encode(), key=key[:64]).digest()  # what follows depends on all before it
    return "".join(out)


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def walk(text: str, key: bytes, kind) -> str:
    """The next text of the same form for which ``kind`` gives the same answer; still one to one."""
    wanted, out = kind(text), same_form(text, key)
    while kind(out) != wanted:
        out = same_form(out, key)
    return out


def address_kind(address: str):
    """None for what is no plain address; else whether it is private."""
    parts = [int(p) for p in address.split(".")]
    if max(parts) > 255 or any(str(int(p)) != p for p in address.split(".")):
        return None
    return parts[0] == 10 or parts[:2] == [192, 168] or (parts[0] == 172 and 16 <= parts[1] < 32) or parts[0] in (0, 127)


HEX = [{c: (row, i) for i, c in enumerate(row)} for row in ("0123456789abcdef", "0123456789ABCDEF")]


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The made-up value that stands for ``value``."""
    key = hashlib.blake2b(kind.encode(), key=key[:64]).digest()
    if kind == "secret":
        return same_form(value, key, next((row.get for row in HEX if row.keys() >= set(value)), place_of))
    if kind == "email":
        name, _, end = value.rpartition(".")
        return f"{same_form(name, key)}.{end}"
    if kind == "ip":
        return walk(value, key, address_kind)
    if kind == "card":
        return walk(value, key, lambda v: passes_luhn(re.sub(r"\D", "", v)))
    if kind == "iban":
        return value[:2] + same_form(value[2:], key)
    if kind == "phone":
        start = re.match(r"(?:\+\d{1,3}|\(?0)?", value).end()  # the country's code or the trunk prefix stays
        return value[:start] + same_form(value[start:], key)
    if value in GENDER:
        names = GENDER[value][1]
        return names[permute(names.index(value), len(names), key)]
    return walk(value, key, GENDER.__contains__)


def replace(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """The text with surrogates, and where each lies in it."""
    if not text:
        return text, []
    parts, entities, at, length = [], [], 0, 0
    for kind, start, end in entities_in(text):
        new = surrogate(kind, text[start:end], key)
        parts += [text[at:start], new]
        length += start - at
        entities.append({"kind": kind, "start": length, "surrogate": new})
        length += len(new)
        at = end
    return "".join([*parts, text[at:]]), entities


def replace_entities(docs: DataFrame, text: str = "text", key: bytes = KEY) -> DataFrame:
    """``docs`` with surrogates in ``text``, and a column ``entities``: kind, place and surrogate of each.

    E-mail and IP addresses, phone, card and account numbers, secrets in
    assignments, and names of persons are replaced.  Null and empty texts stay
    as they are; repeated rows get equal texts.  Other columns pass through (an
    existing ``entities`` column is replaced).
    """
    kept = [c for c in docs.columns if c != "entities"]
    kind = "array<struct<kind: string, start: long, surrogate: string>>"
    asked = docs.select(*kept, F.lit(None).cast(kind).alias("entities"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [replace(t, key) for t in batch.column(kept.index(text)).to_pylist()]
            columns = list(batch.columns)
            columns[kept.index(text)] = pa.array([t for t, _ in new], type=batch.schema.field(text).type)
            columns[-1] = pa.array([e for _, e in new], type=batch.schema.field("entities").type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return asked.mapInArrow(run, asked.schema)


def shared_surrogates(before: DataFrame, key: bytes = KEY, text: str = "text") -> DataFrame:
    """Collision check: surrogates that stand for more than one value (none are expected)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for t in filter(None, batch.column(0).to_pylist()):
                values = {(kind, t[start:end]) for kind, start, end in entities_in(t)}
                found |= {(kind, value, surrogate(kind, value, key)) for kind, value in values}
            columns = zip(*found) if found else ([], [], [])
            yield pa.record_batch([pa.array(c, type=pa.string()) for c in columns], names=["kind", "value", "surrogate"])

    pairs = before.select(text).mapInArrow(run, "kind string, value string, surrogate string").distinct()
    return pairs.groupBy("kind", "surrogate").agg(F.count("*").alias("n_values")).where("n_values > 1")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for the personal data in it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_entities(docs).select("doc_id", "text", F.size("entities").cast("long").alias("n_entities"), "entities")
