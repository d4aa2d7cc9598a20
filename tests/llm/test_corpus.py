"""Near duplicates, repeats, scores, decontamination and packing against plain Python."""

from __future__ import annotations

import math
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quadmill.llm import byte_text, decontaminate, lm_score, near_dup, packing, repeats
from tests.llm.samples import documents, table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^ \t\n\x0b\f\r]+", (text or "").translate(LOWER))


def shingles(text, n):
    w = words(text)
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


@pytest.mark.parametrize("size", [4, 5])
def test_components_equal_brute_force(spark, size):
    sets = {doc: shingles(text, size) for doc, text, *_ in documents()}
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {doc: new if r == old else r for doc, r in root.items()}
    found = near_dup.near_duplicates(table(spark), shingle=size).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (doc, len(sets[doc]), root[doc], root[doc] == doc) for doc in sets
    }
    assert near_dup.drop_near_duplicates(table(spark), shingle=size).count() == sum(root[d] == d for d in root)


def test_pairs_within_a_crowd_are_found(spark):
    # Made-up texts: all share a passage, which is not enough to link them; every second one also shares a few words with the next.
    common = " ".join(f"c{i}" for i in range(300))
    texts = []
    for i in range(400):
        partner = " ".join(f"p{i // 2}.{k}" for k in range(16))
        texts.append(f"{common} {partner} " + " ".join(f"d{i}.{k}" for k in range(34)))
    sets = [shingles(t, 5) for t in texts[:3]]
    similar = lambda a, b: len(a & b) / len(a | b)
    assert similar(sets[0], sets[1]) >= 0.8 > similar(sets[1], sets[2]) > 0.7
    found = near_dup.near_duplicates(table(spark, [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(400)}


def test_repeats_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 40_000)
    found = {r.doc_id: r for r in repeats.drop_repeats(table(spark)).collect()}
    seen = set()
    for doc, text, *_ in documents():
        data, cut = (text or "").encode(), set()
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                cut.update(range(i, i + 100))
            seen.add(window)
        spans = [i for s in found[doc].spans for i in range(s.start, s.end)]
        assert spans == sorted(cut) and found[doc].n_bytes == len(data)
        assert bytes(found[doc].kept) == bytes(b for i, b in enumerate(data) if i not in cut)


def test_scores(spark):
    found = {r.doc_id: r for r in lm_score.score_texts(table(spark)).collect()}
    tokens = {doc: [*words(text), "\n"] for doc, text, *_ in documents()}
    held_out = {doc: zlib.crc32(str(doc).encode()) % 10 == 0 for doc in tokens}
    counts = Counter(t for doc in tokens if not held_out[doc] for t in tokens[doc])
    total = sum(counts.values())
    for doc, seen in tokens.items():
        r = found[doc]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in seen)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[doc], len(seen), sum(t in counts for t in seen), total)
        assert r.base_score == pytest.approx(base)
    fresh = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in fresh) > sum(r.base_score for r in fresh), "better than word counts on unseen texts"


def test_scores_equal_a_walk_through_the_automaton(spark):
    found = {r.doc_id: r for r in lm_score.score_texts(table(spark)).collect()}
    tokens = {doc: [*words(text), "\n"] for doc, text, *_ in documents()}
    training = [seen for doc, seen in tokens.items() if zlib.crc32(str(doc).encode()) % 10]
    counts = Counter(t for seen in training for t in seen)
    pairs = Counter(pair for seen in training for pair in zip(["\n", *seen], seen))
    total = sum(counts.values())
    root = lambda t: (counts[t] - lm_score.DISCOUNT if t in counts else lm_score.DISCOUNT * len(counts)) / total
    for doc, seen in tokens.items():
        state, score = "\n", 0.0
        for t in seen:
            failure = lm_score.PRIOR / (counts[state] + lm_score.PRIOR)
            own = pairs[state, t] / (counts[state] + lm_score.PRIOR)
            score += math.log10(own + failure * root(t))
            state = t
        assert found[doc].score == pytest.approx(score)


def test_crafted_long_words_differ():
    # Two words of 2,048 letters that any polynomial hash modulo 2^64 takes for one.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    data = np.frombuffer(bytes(97 + b for b in bits) + bytes(98 - b for b in bits), dtype=np.uint8)
    one, other = byte_text.word_hash(data, np.array([0, 2048]), np.array([2048, 4096]))
    assert one != other


def test_decontamination_equals_brute_force(spark):
    letters = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda t: letters.findall((t or "").translate(LOWER))
    texts = {doc: text for doc, text, *_ in documents()}
    items = [(1, " ".join(texts[5].split()[10:30])), (2, "two, WORDS"), (3, None), (4, " .. "), (5, texts[80].replace("\n", " ")), (5, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(item)
    found = decontaminate.find_matches(table(spark), benchmark)
    rows = found.select("doc_id", "text", "n_words", "matches", decontaminate.n_covered(found.matches).alias("n_hit")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        w, hit, hits = split(r.text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    hits |= owners
        assert (r.n_words, r.n_hit, {m["item"] for m in r.matches}) == (len(w), len(hit), hits)
    clean = {r.doc_id for r in rows if not r.n_hit}
    assert {r.doc_id for r in decontaminate.drop_contaminated(table(spark), benchmark).collect()} == clean
    assert decontaminate.drop_contaminated(table(spark), benchmark.limit(0)).count() == len(texts)


def test_longest_match_is_one_match(spark):
    text = " ".join(f"w{i}" for i in range(40))
    benchmark = spark.createDataFrame([(1, f"before {text} after")], "item_id long, text string")
    rows = [(1, f"x y {text} z", "en", "s", 0)]
    (found,) = decontaminate.find_matches(table(spark, rows), benchmark).collect()
    assert [tuple(m) for m in found.matches] == [(1, 1, 2, 40)]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {doc: text or "" for doc, text, *_ in documents()}
    pieces = packing.pack(table(spark)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.ids_crc32 == zlib.crc32(p.ids)
    for doc, text in texts.items():
        ids = np.concatenate([np.frombuffer(p.ids, dtype="<u4") for p in sorted(by_doc[doc], key=lambda p: p.start)])
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.WINDOW


def test_marks_and_long_white_space_are_encoded_like_the_reference():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    words = " ".join(f"word{i}" for i in range(60))
    for text in ("a <|endoftext|> b<|endoftext|>", "<|endoftext|>", " " * 1_000_000, words + " " * 1_100_000, f"{words}\n\n  {words}"):
        assert packing.encoder(folder)(text) == tokenizer.encode(text, add_special_tokens=False).ids
    assert packing.encoder(folder)("<|endoftext|>") == [50256]


def test_counts_beyond_32_bits_survive():
    for counts in (np.array([], dtype=np.int64), np.array([0, 7]), np.array([1, 6_000_000_000])):
        (back,) = lm_score.unpack(pa.chunked_array([pa.array([lm_score.packed(counts)], type=pa.binary())]))
        assert back.tolist() == counts.tolist()


def test_packed_lengths_leave_little_room():
    lengths = np.random.default_rng(1).integers(1, 2049, 4000)
    packed = packing.pack_lengths(lengths)
    assert sorted(i for s in packed for i in s) == list(range(4000))
    assert max(lengths[s].sum() for s in packed) <= 2048
    assert lengths.sum() / 2048 / len(packed) > 0.95


@pytest.mark.parametrize("operator", [near_dup.near_duplicates, repeats.drop_repeats, lm_score.score_texts, packing.pack])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).count() == 0
