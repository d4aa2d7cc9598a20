"""Quality rules, line dedup, URL filters and surrogates against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from quadmill.llm import line_dedup, quality, surrogates, url_filter
from tests.llm.samples import documents, table

SPACE = re.compile("[ \t\n\x0b\f\r]+")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def test_quality_counts_equal_brute_force(spark):
    docs = table(spark).withColumnRenamed("lang", "quality")  # a clashing name
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert len(found) == len(documents())
    for doc, text, *_ in documents():
        w, q = words(text), found[doc].quality
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert q.n_words == len(w)
        assert q.word_chars == sum(map(len, w))
        assert q.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert q.n_dup_lines == len(lines) - len(set(lines))
        assert q.n_repeat_words == len(repeated)
        assert q.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (q.base_failed and q.kept)


def test_quality_of_an_empty_table(spark):
    assert quality.drop_low_quality(table(spark, [])).count() == 0


def test_lines_on_many_sites_go(spark):
    rng_lines = {i: f"text of its own number {i} that fills most of the page " * 3 for i in range(30)}
    rows = [(i, f"Made-up notice\n{t}\n\nrare {i // 4}", "en", f"s{i % 10}", 0) for i, t in rng_lines.items()]
    rows += [(90, "Made-up notice", "en", "s1", 0), (91, None, "en", "s2", 0), (92, "", None, None, 0), (92, "", None, None, 0)]
    found = defaultdict(list)
    for r in line_dedup.drop_spread_lines(table(spark, rows), min_sites=10).collect():
        found[r.doc_id].append(r)
    for i, t in rng_lines.items():
        assert found[i][0].text == f"{t}\n\nrare {i // 4}"
        assert found[i][0].lines.n_removed == 1
    assert found[90][0].text == "Made-up notice", "a text of nothing but such lines stays whole"
    assert found[91][0].text is None and len(found[92]) == 2


def test_spread_near_the_threshold_is_exact(spark):
    rows = [(i * 100 + s, f"line {i}", "en", f"s{s}", 0) for i in range(5, 16) for s in range(i)]
    hashes = line_dedup.spread_lines(table(spark, rows), "text", "source", 10)
    assert hashes.count() == 6


def test_url_rules_equal_brute_force(spark):
    urls = [
        None, "", "no scheme.com/", "http://com", "http://com/", "https://A.Example.COM/en/x?q#f", "http://www.example.com/en/",
        "http://xexample.com/en/", "http://a.www.example.com/en/1", "http://example.com?x", "http://b.net/fr/", "http://net/es/1",
        "http://b.net/de/", "http://example.com./en/", "ftp://u@example.com:80/en/",
    ]
    rows = [(i % 15, u, "en", "s", 0) for i, u in enumerate(urls * 3)]
    found = url_filter.apply_rules(table(spark, rows), url_filter.rule_table(spark), url="text").collect()
    assert len(found) == len(rows)
    for r in found:
        rest = r.text.split("://", 1)[1] if r.text and "://" in r.text else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        fits = [
            (len(h + p), h + p, v) for h, p, v in url_filter.RULES
            if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)
        ]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(r["filter"]) == (host.lower(), path, rule, verdict)


# All personal data below is made up for the test.
TEXTS = [
    "write to anna.b@mail6.example.com or 10.1.2.3, not v1.2.3.4.5",
    "card 4111 1111 1111 1111 and again 4111 1111 1111 1111, phone +1 (243) 555-5526",
    'token = "5d190bd7c06284de91015a36974748794293dd8a"',
    "Frau Petra Müller met Mr. John Smith on 2020-01-02",
    None,
    "",
]


def test_surrogates_keep_form_and_identity(spark):
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(TEXTS * 2)]
    found = {r.doc_id: r for r in surrogates.replace_entities(table(spark, rows)).collect()}
    for i, text in enumerate(TEXTS):
        new = found[i].text
        assert new == found[i + len(TEXTS)].text, "one value has one surrogate everywhere"
        if text:
            assert len(new) == len(text) or "Petra" in text
            for e in found[i].entities:
                assert new[e.start : e.start + len(e.surrogate)] == e.surrogate and e.surrogate not in text
    cards = re.findall(r"\d{4} \d{4} \d{4} \d{4}", found[1].text)
    assert cards[0] == cards[1] and surrogates.passes_luhn(cards[0].replace(" ", ""))
    assert re.search(r"Frau (\w+)", found[3].text)[1] in surrogates.GIVEN_NAMES["female", "latin"]
    assert "2020-01-02" in found[3].text and "v1.2.3.4.5" in found[0].text
    assert surrogates.shared_surrogates(table(spark, rows)).count() == 0


def test_surrogates_are_one_to_one():
    numbers = [f"{n:04d}" for n in range(10_000)]
    new = [surrogates.same_form(n, b"k") for n in numbers]
    assert sorted(new) == numbers and all(a != b for a, b in zip(numbers, new))
    long = ["7" * 300 + str(n) for n in range(10)]
    assert len({surrogates.same_form(n, b"k") for n in long}) == 10


def test_persons_and_phones_in_plain_text():
    # All names and numbers are made up for the test.
    new = lambda text: surrogates.replace(text, b"k")[0]
    for text in ["01 23 45 67 89", "0171 2345678", "555 123 4567"]:
        changed = new(f"call {text} today").removeprefix("call ").removesuffix(" today")
        assert changed != text and re.sub(r"\d", "0", changed) == re.sub(r"\d", "0", text)
    given, last, again = re.fullmatch(r"(\w+) (\w+) called; later (\w+) left", new("John Smith called; later Smith left")).groups()
    assert given in surrogates.GIVEN_NAMES["male", "latin"] and given != "John" and last == again != "Smith"
    assert re.fullmatch(r"Mr\. (?!Kevin)\w+ (?!Smith)(\w+) and Mr\. \1", new("Mr. Kevin Smith and Mr. Smith"))
    for name in ["Claire", "Ирина", "Žižek", "王小明", "שלום"]:
        assert not set(new(f"Mrs. {name}").split()) & {name}
    assert new("Анна пошла домой, Paris is far") == "Анна пошла домой, Paris is far"


def test_short_pages_lose_their_notices_and_copies_stay_whole(spark):
    # Made-up pages: two notices make up most of each short page; one document is copied, with small edits, to many sites.
    notices = "We use cookies to improve your visit to this site.\nSubscribe to our newsletter for weekly updates."
    rows = [(i, f"{notices}\nPage {i} tells of a journey number {i}.", "en", f"s{i}", 0) for i in range(20)]
    copied = [f"Paragraph {k} of a text that many sites took over, word for word." for k in range(20)]
    rows += [(100 + i, "\n".join([*copied[:7], f"edited {i}", *copied[8:]]), "en", f"s{i}", 0) for i in range(20)]
    for r in line_dedup.drop_spread_lines(table(spark, rows)).collect():
        old = next(t for d, t, *_ in rows if d == r.doc_id)
        assert r.text == (old if r.doc_id >= 100 else f"Page {r.doc_id} tells of a journey number {r.doc_id}.")


def test_languages_without_stop_words_are_not_judged_by_them(spark):
    dutch = "Vandaag gaan wij samen naar buiten omdat mooi weer wordt verwacht langs onze kust."
    polish = "Dzisiaj razem idziemy na długi spacer ponieważ pogoda będzie ładna nad naszym morzem."
    shuffled = lambda text: " ".join(" ".join(random.Random(i).sample(text.split(), 13)) for i in range(6))
    german = " ".join(f"(Der) Hund{i} und, die Katze{i} gehen." for i in range(12))
    junk = " ".join(f"word{i} other{i} thing{i}" for i in range(30))
    rows = [(1, shuffled(dutch), "nl", "s", 0), (2, shuffled(polish), None, "s", 0), (3, german, "de", "s", 0), (4, junk, "en", "s", 0)]
    assert sorted(r.doc_id for r in quality.drop_low_quality(table(spark, rows)).collect()) == [1, 2, 3]
