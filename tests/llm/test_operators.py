"""Each corpus operator against a plain version, on small rows with odd ones among them."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import chat, html_text, mixing, near_dup, packing, pii, quality, token_codes, top_vectors, toxicity
from tidemark.llm.batches import split_words, text_slices
from tidemark.llm.graph import connected_components
from tidemark.llm.tokens import tokenizer_file

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int, _copies int, id string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: null and empty texts, repeated rows, a long text, clashing column names."""
    words = [f"word{i}" for i in range(60)]
    near = [*words[:30], "other", *words[31:]]
    rows = [
        (1, " ".join(words), "en", "a"), (2, " ".join(near), "en", "a"), (3, " ".join(words).upper(), "de", "b"),
        (4, None, "en", None), (5, "", None, "b"), (6, " \n\t", "en", "c"), (7, "word", "en", "c"),
        (8, " ".join(f"w{i}" for i in range(9000)), "en", "a"), (9, "Call +1 (555) 010-9999, mail a.b@c.example.", "en", "b"),
        (1, " ".join(words), "en", "a"), (None, "no id at all", "en", "a"),
    ]
    return spark.createDataFrame([(*r, 0, 1, "x") for r in rows], DOCUMENTS)


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(50, 40), (40, 60)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 21)}, 40: 40, 50: 40, 60: 40}


def test_near_duplicates(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dup.near_duplicates(docs, 2).collect()}
    assert found[1] == (59, 1) and found[2][1] == 1 and found[3] == (59, 1)
    assert found[4] == (0, 4) and found[5] == (0, 5) and found[7] == (1, 7) and found[8] == (8999, 8)
    assert near_dup.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_keep_every_link(spark, monkeypatch):
    """Near copies of one text, and a chain of texts that are only like their neighbours, over many blocks."""
    monkeypatch.setattr(near_dup, "BLOCK_DOCUMENTS", 20)
    rng, words, texts = np.random.default_rng(6), [f"w{i}" for i in range(100)], []

    def changed(text: list[str], n: int) -> list[str]:
        text = list(text)
        for i in rng.choice(len(text), n, replace=False):
            text[i] = f"x{rng.integers(10**9)}"
        return text

    texts = [changed(words, int(rng.integers(0, 7))) for _ in range(120)]
    for _ in range(40):
        texts.append(changed(texts[-1], 3))
    rng.shuffle(texts)
    sets = [set(zip(t, t[1:])) for t in texts]
    component = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            both = len(own & sets[j])
            if 100 * both >= 80 * (len(own) + len(sets[j]) - both):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    moved, full_sets = [], near_dup._full_sets
    monkeypatch.setattr(near_dup, "_full_sets", lambda size: moved.append(size) or full_sets(size))
    found = {r.doc_id: r.component_id for r in near_dup.near_duplicates(docs, 2).collect()}
    assert moved == [2]  # small and large families share one join with the texts
    assert 1 < len(set(component)) < 60 and found == dict(enumerate(component))


def test_near_copies_without_an_id_are_dropped(spark):
    def text(name: str, changed: int = -1) -> str:
        return " ".join("other" if i == changed else f"{name}{i}" for i in range(200))

    rows = [(7, text("a")), (None, text("a", 50)), (None, text("b")), (None, text("b", 90)), (None, text("c")), (3, text("d")), (3, text("e"))]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id bigint, text string, _id int")
    assert {r._id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {5}
    kept = [(r.doc_id, r.text.split()[0]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(3, "d0"), (3, "e0"), (7, "a0"), (None, "b0"), (None, "c0")]


def test_packing_fills_sequences(docs):
    pieces = packing.token_pieces(docs, tokenizer_file(), capacity=256).withColumn("runs", F.lit(1))
    rows = packing.pack(pieces, 256).orderBy("sequence_id", "offset").collect()
    plain = Tokenizer.from_str(tokenizer_file())
    texts = [r.text or "" for r in docs.collect()]
    assert sum(r.length for r in rows) == sum(len(e.ids) + 1 for e in plain.encode_batch(texts, add_special_tokens=False))
    ends: dict[int, int] = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    gaps: list[int] = []  # plain best fit, one piece at a time
    for length in sorted((r.length for r in rows), reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is not None:
            gaps.remove(gap)
        gaps.append((256 if gap is None else gap) - length)
    assert max(ends.values()) <= 256 and sorted(256 - n for n in ends.values()) == sorted(gaps)


def test_token_files_round_trip(spark, docs, tmp_root):
    token_codes.write_tokens(docs, tokenizer_file(), f"{tmp_root}/tokens")
    rows = token_codes.read_documents(spark, f"{tmp_root}/tokens").orderBy("start").collect()
    plain, start = Tokenizer.from_str(tokenizer_file()), 0
    for row, doc in zip(rows, sorted(docs.collect(), key=lambda d: (d.doc_id is not None, d.doc_id))):
        ids = [*plain.encode(doc.text or "", add_special_tokens=False).ids, 1]
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_any_token_is_read_directly():
    ids = np.random.default_rng(0).integers(0, 70_000, 3000).astype(np.uint32)
    levels = token_codes.encode_levels(ids)
    for start, stop in [(0, 3000), (0, 0), (511, 513), (1024, 1025), (2999, 3000), (7, 2222)]:
        assert (token_codes.read_tokens(levels, start, stop) == ids[start:stop]).all()


def test_mixing(spark, docs):
    rows = [(i, "big" if i % 3 else "small", 10 + i % 50) for i in range(900)] + [(5000, None, 0)] * 4
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    copies = mixing.rounded_copies(sized).toPandas()
    assert copies["n_rows"].sum() == len(rows)
    copies["taken"] = copies["size"] * (copies["n_rows"] * copies["copies"] + copies["extra_rows"])
    for _, own in copies[copies["size"] > 0].groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) < 60
    assert (copies["taken"] <= 3 * copies["size"]).all()
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, mixed.collect()))
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mixing_with_one_very_long_document_in_each_source(spark):
    rows = [(1000 * s + i, f"s{s:02}", 50 + i * 37 % 900) for s in range(24) for i in range(200)]
    rows += [(1000 * s + 999, f"s{s:02}", 60_000) for s in range(24)]
    copies = mixing.rounded_copies(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).toPandas()
    assert len(copies) == len(rows) and copies["extra_rows"].isin([0, 1]).all()
    copies["taken"] = copies["size"] * (copies["copies"] + copies["extra_rows"])
    for _, own in copies.groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) < 100
    assert 10 <= copies[copies["size"] == 60_000]["extra_rows"].sum() <= 22  # 16 expected


def test_chat_round_trip(spark):
    # Made up: long conversations, control strings in texts and roles, nulls and repeated turns.
    rows = [(1, 0, "system", "Be <|end|>\n kind \\1"), (2, 0, None, None), (2, None, "assistant", "late"), (3, 0, "a|b>", "x")]
    rows += [(1, i, ("user", "assistant")[i % 2], f"<|user|> {i} " + "word " * (i * 7 % 90)) for i in range(1, 60)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.format_conversations(turns, span_words=200)
    assert windows.filter("conv_id = 1").count() > 3 and windows.filter("repeated_turns > 0").count() > 2
    read = {r.conv_id: (r.n_turns, r.turns, r.loss_text) for r in chat.read_conversations(windows).collect()}
    own = [(r[2], r[3]) for r in sorted(r for r in rows if r[0] == 1)]
    assert read[1] == (60, "".join(f"{a}\n{b}\n" for a, b in own), "".join(b for a, b in own if a == "assistant"))
    assert read[2] == (2, "\n\nassistant\nlate\n", "late") and read[3] == (1, "a|b>\nx\n", "")


def test_top_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    data = np.round(rng.normal(0, 0.1, (1500, 8)), 2)  # coarse values, so scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000, None), (5020, [None, 1.0]), (5040, [float("nan")])]
    found = top_vectors.top_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id % 20 = 0", 5)
    whole = np.floor(64 * data).astype(int)
    want = set()
    for q in range(0, 1500, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:5]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want


def test_personal_data(docs):
    # Made up: the numbers are reserved for examples or fail their checks.
    text = "x@y.example 10.0.0.256 10.0.0.25; 4111 1111 1111 1111, 4111111111111112 +1 (555) 010-9999 +12"
    assert pii.span_list(pii.fixed_spans(text)) == "email:0:11,ip:23:32,card:34:53,phone:72:89"
    model = pii.train_span_model(docs)
    redacted = {r.doc_id: r.text for r in pii.redact(docs, model).collect()}
    assert redacted[9] == "Call <PHONE>, mail <EMAIL>." and redacted[4] is None and redacted[5] == ""
    assert pii.find_personal_data(docs, model).count() == docs.count()


def test_addresses_in_any_text():
    """Like the pattern, on made-up runs of its characters, and quick on a long run without a domain."""
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = np.random.default_rng(9)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab1@@..-+ é"), rng.integers(0, 25)))
        assert [s for s in pii.fixed_spans(text) if s[1] == 0] == [(m.start(), 0, m.end()) for m in pattern.finditer(text)]
    assert pii.fixed_spans("a" * 2_000_000 + "@ x@y.example")[0][0] == 2_000_002


def test_personal_data_next_to_other_numbers(spark):
    # Made up: each format runs on into the number behind it, so only the trained model finds these two.
    rng = np.random.default_rng(4)

    def card() -> str:
        head = "4" + "".join(map(str, rng.integers(0, 10, 14)))
        return next(head + str(d) for d in range(10) if pii.luhn(head + str(d)))

    texts = [f"call +1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)} now, pay {card()} or so" for _ in range(80)]
    texts += [f"order {int(card()) + 1} of 2024-01-02 10 20 30 token a{rng.integers(10**8, 10**9)}b" for _ in range(80)]
    model = pii.train_span_model(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    number = card()
    fixed, spans = model.spans(f"at +1 (269) 555-3296 {number} there, not {int(number) + 1}")
    assert pii.fixed_spans(f"+1 (269) 555-3296 {number}") == [] == fixed
    assert pii.span_list(spans) == "phone:3:20,card:21:37"


def test_personal_data_in_other_formats(spark):
    # Made up: addresses written with (at), national numbers behind a contact word, and look-alikes.
    rng = np.random.default_rng(7)

    def number() -> str:
        return f"({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"

    texts = [f"please call {number()} or write to user{i}(at)mail.example today" for i in range(80)]
    texts += [f"lunch @ {i}.30 and order {number()} with part {rng.integers(10**9, 10**10)}" for i in range(80)]
    model = pii.train_span_model(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    fixed, spans = model.spans("Call (269) 555-3296, or ann.b(at)post.example; order (269) 555-3297 @ 9.30")
    assert fixed == [] and pii.span_list(spans) == "phone:5:19,email:24:45"


def test_personal_data_is_learnt_from_every_document(spark):
    # Made up: a few contact numbers and look-alikes among many documents without any.
    numbers = [f"({200 + 7 * i}) 555-{1000 + 37 * i}" for i in range(80)]
    texts = [f"please call {n} today" if i % 2 else f"lunch and order {n} with part" for i, n in enumerate(numbers)]
    few = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    docs = few.unionByName(spark.range(100, 100_000).selectExpr("id as doc_id", "'nothing' as text"))
    assert pii.count_candidates(docs).agg({"copies": "sum"}).first()[0] >= 80
    spans = pii.train_span_model(docs).spans("Call (269) 555-3296; order (269) 555-3297 now")[1]
    assert pii.span_list(spans) == "phone:5:19"


def test_toxicity_on_held_out_texts(spark):
    # Made up: "blarg" stands for an insult.
    rng = np.random.default_rng(5)
    plain = ["stone", "river", "green", "table", "window", "paper"]
    rows = [(i, " ".join(rng.choice(plain, 30)) + (" Blarg!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").filter("doc_id < 300"))
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((score[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) and score[900] == score[901] < 0.5
    assert toxicity.keep_clean(docs, model).count() == 302
    unlabelled = toxicity.train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(docs, unlabelled).agg(F.max("score")).first()[0] < 0.5


def test_quality_measures(docs):
    found = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    assert found[1].n_words == 60 and found[1].n_repeat_words == 0 and found[4].n_words == 0 and not found[4].kept
    hashes = np.array([1, 2, 3, 9, 1, 2, 3, 4], np.uint64)
    assert quality.repeated_words(hashes) == 6 and quality.repeated_lines("a\n\nb\na\na\n \n ") == 2


def test_quality_measures_equal_plain_counts(spark):
    """Over random made-up texts of few words, so that lines and windows repeat, with odd white space."""
    rng = np.random.default_rng(8)
    parts = ["a", "b,", "É#", "<c>", "10%", "\xa0", " ", " ", " ", "\t", "\n", "\n", "\r\n", "\x0b"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 160))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("lang", F.lit("en"))
    for r in quality.quality_rules(docs).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words),
        )
        assert tuple(r)[1:7] == want


def test_quality_rejects_texts_unlike_their_language(spark):
    """Also where every text of a language is junk. All texts are made up."""
    rng = np.random.default_rng(3)

    def prose(lang: str) -> str:
        common = quality.REFERENCES[lang].words
        rest = ["".join(rng.choice(list("etaoinshrdlu"), rng.integers(3, 10))) for _ in range(400)]
        share = sum(common.values()) / 1000
        pick = rng.random(400) < share
        often = rng.choice(list(common), 400, p=np.array(list(common.values())) / sum(common.values()))
        words = [str(often[i]) if pick[i] else rest[i] for i in range(400)]
        return "".join(w.capitalize() + " " if i % 12 == 0 else w + (". " if i % 12 == 11 else " ") for i, w in enumerate(words))

    def codes() -> str:
        return " ".join(f"{rng.integers(10**6)}|{rng.integers(10**4)}" for _ in range(200))

    def letters() -> str:
        return " ".join("".join(rng.choice(list("qwxzkvjb"), 6)) for _ in range(300))

    rows = [(i, lang, prose(lang)) for i, lang in enumerate(["en", "fr", "de", "es"])]
    rows += [(10, None, rows[1][2]), (11, "eo", letters()), (12, "en", "the river and the stone " + " ".join(map(str, range(60))))]
    rows += [(i, "fr", codes()) for i in range(20, 30)] + [(i, "es", letters()) for i in range(30, 40)] + [(40, None, letters())]
    kept = {r.doc_id: r.kept for r in quality.quality_rules(spark.createDataFrame(rows, "doc_id bigint, lang string, text string")).collect()}
    assert {i for i, ok in kept.items() if ok} == {0, 1, 2, 3, 10, 11, 12}


def test_page_text(spark):
    # Made up page with an unclosed tag, a character reference, and parts that are not the article.
    html = (
        "<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><ul><li><a>Home</a></li></ul></nav>"
        "<article><h1>Title &amp; more</h1><p>First <b>bold\n text<p>Second<br>line</p><div class='ad'>Buy now</div></article>"
        "<div class='comments'><p>Nice page</p></div><footer>Imprint</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.train_labeller(pages)).collect()}
    assert found == {1: "Title & more\nFirst bold text\nSecond line", 2: "", 3: ""}


def test_pages_with_broken_markup():
    # Made up pages: an unknown section, a comment and a tag that never end, and a great many unclosed tags.
    def texts(html: str) -> list[str]:
        return [text for _, text in html_text.page_blocks(html)]

    assert texts("<p>a</p><![foo[b]]><p>c</p><![if x]><p>d") == ["a", "c", "d"]
    assert texts("<p>a &lt;b&gt;</p><!-- never <p>closed") == ["a <b>"] and texts("<p>a<div class='x") == ["a"]
    assert texts("<p>3 < 4</p>2 <") == ["3 < 4", "2 <"]
    many = 100_000
    assert len(texts("".join(f"<b class=c{i}><div>x" for i in range(many)))) == many
    assert len(texts("<i>" * many + "<div>y</div></u>" * many)) == many


def test_similarity_estimate():
    left, right = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    packed = [near_dup.pack_low_bits(near_dup.minima(near_dup.mix64(s))) for s in (left, right)]
    assert abs(near_dup.estimated_similarity(*packed) - 800 / 1200) < 0.2
    assert len(list(near_dup.shingle_sets(pa.array(["a b c", "a", ""], pa.large_string()), 2))) == 3


def test_slices_of_texts_keep_their_words():
    texts = [f"É{i} two {'x' * 50}" if i % 9 else None for i in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    words = []
    for _, part in text_slices(batch, most=1000):
        found = split_words(pa.compute.ascii_lower(part))
        words += found.vocabulary.take(pa.array(found.codes)).to_pylist()
    assert words == [w for t in texts if t for w in t.split()]
