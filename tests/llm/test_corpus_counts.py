"""Collocations, ranked search and line deduplication against plain versions, on small rows with odd ones."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm.collocations import mine_collocations
from tidemark.llm.line_dedup import CuckooFilter, LineStore, drop_repeated_lines, line_keys
from tidemark.llm.ranked_search import rank_documents

DOCUMENTS = "doc_id bigint, text string, lang string, key string, rank int, n int, term string, lines int"


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: shared lines and phrases, nulls, repeated rows, a long text, letters outside ASCII."""
    rng = np.random.default_rng(3)
    words = ["the", "Sea", "level", "É", "rises", "a\x01b", "of", "x-1", "mean", "tide"]
    out = []
    for i in range(120):
        lines = [" ".join(rng.choice(words, rng.integers(0, 12))) + rng.choice([".", ", the mean", "!", " "]) for _ in range(rng.integers(0, 6))]
        lines.insert(int(rng.integers(0, len(lines) + 1)), ["\t Subscribe NOW ", "subscribe now", "Mean sea level rises"][i % 3])
        out.append((i, "\n".join(lines), [None, "en", "de"][i % 3]))
    return [*out, out[5], (200, None, "en"), (201, "", None), (202, "\n \n", "en"), (203, "the mean tide " * 20_000, "en"), (None, "no id", "en")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names the operators use for themselves."""
    return spark.createDataFrame([(*r, "k", 1, 2, "t", 3) for r in rows], DOCUMENTS)


def test_collocations(docs, rows):
    counts, total = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= 5}
    inside = {
        (lang, words[i : i + k]) for (lang, words), n in found.items() for k in range(2, len(words))
        for i in range(len(words) - k + 1) if 100 * n >= 80 * found[lang, words[i : i + k]]
    }
    want = defaultdict(list)
    for (lang, words), a in found.items():
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
        if (lang, words) not in inside:
            want[lang].append((-score, -a, " ".join(words).encode(), *parts[k]))
    expected = {
        (lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, own in want.items() for i, (score, a, phrase, left, right) in enumerate(sorted(own)[:40])
    }
    assert len(expected) > 60
    assert {tuple(r) for r in mine_collocations(docs, least=5, top=40).collect()} == expected
    assert mine_collocations(docs.limit(0)).count() == 0


def test_ranked_search(spark, docs, rows):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    texts = [(i, Counter(term.findall(lower(text or "")))) for i, text, _ in rows if i is not None]
    n_docs, n_terms = sum(1 for _, c in texts if c), sum(sum(c.values()) for _, c in texts)
    held = Counter(t for _, c in texts for t in c)
    items = [(1, "Mean tide of the É"), (2, None), (3, "unheard"), (4, "subscribe subscribe 1"), (5, "b"), (5, "a")]
    expected = set()
    for item in {i for i, _ in items}:
        asked = Counter(t for i, text in items if i == item for t in term.findall(lower(text or "")))
        scores = []
        for doc, counts in texts:
            m = 25 + 75 * sum(counts.values()) * n_docs // n_terms
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in asked}
            score = sum(q * weights[t] * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t, q in asked.items())
            scores += [(-score, doc)] if score else []
        expected |= {(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:7])}
    queries = spark.createDataFrame([(*i, 0) for i in items], "item_id bigint, text string, block int")
    assert {tuple(r) for r in rank_documents(docs.repartition(5), queries, top=7).collect()} == expected
    assert rank_documents(docs.limit(0), queries).count() == rank_documents(docs, queries.limit(0)).count() == 0


def kept_lines(rows: list[tuple], others: list[tuple] = ()) -> Counter:
    """Each row without the lines that at least ten documents hold."""

    def key(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    held = Counter(k for _, text, _ in [*rows, *others] for k in {key(line) for line in (text or "").split("\n")})
    out = Counter()
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < 10]
        out[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


def test_repeated_lines(spark, docs, rows, tmp_root):
    keys, store = line_keys(docs), LineStore(spark, f"{tmp_root}/store")
    store.insert(keys)
    found = Counter(tuple(r) for r in drop_repeated_lines(docs, keys, store).collect())
    assert found == kept_lines(rows) and sum(r[3] * n for r, n in found.items()) > 100
    empty = docs.limit(0)
    assert drop_repeated_lines(empty, line_keys(empty), store).count() == 0


def test_deleting_documents_undoes_their_insertion(spark, docs, rows, tmp_root):
    early, late = docs.filter("doc_id % 4 > 0"), docs.filter("doc_id % 4 = 0")
    own = [r for r in rows if r[0] is not None and r[0] % 4]
    keys, store = line_keys(early), LineStore(spark, f"{tmp_root}/store")
    store.insert(keys)
    before = {tuple(r) for r in store.references().collect()}
    store.insert(line_keys(late))
    found = Counter(tuple(r) for r in drop_repeated_lines(early, keys, store).collect())
    assert found == kept_lines(own, [r for r in rows if r[0] is not None and r[0] % 4 == 0])
    store.delete(line_keys(late))
    assert {tuple(r) for r in store.references().collect()} == before
    assert Counter(tuple(r) for r in drop_repeated_lines(early, keys, store).collect()) == kept_lines(own)
    store.delete(keys)
    assert store.references().count() == 0 and store.repeated(keys).count() == 0


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(0, 2**63, 30_000).astype(np.uint64)
    own, others = keys[:4000], keys[4000:]
    filter_ = CuckooFilter.holding(own)
    assert filter_.contains(own).all() and filter_.contains(others).mean() < 0.001
    filter_.remove(own[:2000])
    assert filter_.contains(own[2000:]).all() and filter_.contains(own[:2000]).mean() < 0.01
    assert filter_.add(own[:2000]) and CuckooFilter.from_bytes(filter_.to_bytes()).contains(own).all()
    assert not CuckooFilter(np.zeros((4, 4), np.uint16)).add(own)
