r"""Personal data: candidate spans, judged by fixed formats and by gradient-boosted trees.

Four formats are always redacted: e-mail addresses, IP addresses, payment cards that pass the Luhn
check, and international phone numbers. A format takes the longest run of characters it allows, so
it misses a phone number or card with another number right behind it. Generators with a wider net
therefore propose overlapping spans: every run of neighbouring digit groups of a likely length.
Boosted trees score them by their format and context.

The trees learn from the candidates of all documents. Those that are a span of a fixed format
are positive, and so are addresses written with (at) and national numbers right behind a word such
as "call". Those inside a longer match that the format refused are left out, as their truth is
unknown. All others are negative. The threshold of each kind is the lowest score above which at
least 99 % of held-out candidates are positive. Candidates above it that touch no other span are
added.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import read_table, text_slices

KINDS = ["email", "ip", "card", "phone"]
# An address is a local part, @ and a domain; the other formats are patterns.
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
FORMATS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LIKELY_EMAIL = re.compile(
    r"(?<![\w.%+-])[\w.%+-]+ ?(?:@|\(at\)|\[at\]) ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)+"
)
LIKELY_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:[.:][0-9]{1,3}){3,}")
DIGIT_GROUPS = re.compile(r"[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){6,}")
DIGITS = re.compile(r"[0-9]+")
MORE_DIGITS = re.compile(r"[ ().-]{0,2}[0-9]")
HIDDEN_AT = re.compile(r"\(at\)|\[at\]")
CONTACT = re.compile(r"\b(?:call|phone|telephone|tel|mobile|fax)[.: ]{1,3}$", re.IGNORECASE)
HIGHEST = 40.0
PRECISION = 0.99
MIN_POSITIVES = 20

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, found from each @ outwards, so that no run is read twice."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = start < at and DOMAIN.match(text, at + 1)
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def format_matches(text: str) -> tuple[list[Span], list[Span]]:
    """What the four formats match, by start and then kind: spans that pass their checks, and refused ones."""
    spans: tuple[list[Span], list[Span]] = ([], [])
    spans[0].extend((start, 0, stop) for start, stop in _emails(text))
    for m in FORMATS["ip"].finditer(text):
        sound = all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))
        spans[not sound].append((m.start(), 1, m.end()))
    for m in FORMATS["card"].finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            sound = 14 <= len(digits) <= 19 and luhn(digits)
            spans[not sound].append((m.start(), 2, m.end()))
    for m in FORMATS["phone"].finditer(text):
        sound = 10 <= sum(c.isdigit() for c in m[0]) <= 15
        spans[not sound].append((m.start(), 3, m.end()))
    return sorted(spans[0]), sorted(spans[1])


def fixed_spans(text: str) -> list[Span]:
    """The spans of the four formats, by start and then kind."""
    return format_matches(text)[0]


def _number_spans(text: str) -> Iterator[Span]:
    """Neighbouring digit groups that together have as many digits as a card or a phone number.

    Digits with a letter next to them belong to a token or a code, not to a number.
    """
    for run in DIGIT_GROUPS.finditer(text):
        groups = [m.span() for m in DIGITS.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            if text[max(0, start - 1) : start].isalpha():
                continue
            head = text[max(run.start(), start - 2) : start]
            begin = start - len(head) + len(head.rstrip("+("))
            digits = 0
            for first, stop in groups[i : i + 19]:
                digits += stop - first
                if digits > 19 or text[stop : stop + 1].isalpha():
                    break
                if digits >= 13:
                    yield start, 2, stop
                if 7 <= digits <= 15:
                    yield begin, 3, stop


def candidates(text: str) -> list[Span]:
    """Overlapping spans that may be personal data."""
    spans = [(m.start(), 1, m.end()) for m in LIKELY_IP.finditer(text)]
    if "@" in text or "(at)" in text or "[at]" in text:
        spans += [(m.start(), 0, m.end()) for m in LIKELY_EMAIL.finditer(text)]
    return [*spans, *_number_spans(text)]


class Cover:
    """The parts of a text that some spans cover."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, _, stop in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], stop)
            else:
                self.starts.append(start)
                self.ends.append(stop)

    def touches(self, span: Span) -> bool:
        at = bisect_left(self.starts, span[2])
        return at > 0 and self.ends[at - 1] > span[0]

    def add(self, span: Span) -> None:
        """Cover a span that touches none so far."""
        at = bisect_left(self.starts, span[0])
        self.starts.insert(at, span[0])
        self.ends.insert(at, span[2])


def _announced(text: str, start: int) -> bool:
    """Whether a word such as "call" stands right before a place."""
    return CONTACT.search(text[max(0, start - 14) : start]) is not None


def other_format(text: str, span: Span) -> bool:
    """Whether a candidate is an address written with (at), or a whole national number behind a contact word."""
    start, kind, stop = span
    found = text[start:stop]
    if kind == 0:
        return HIDDEN_AT.search(found) is not None
    if kind != 3 or "+" in found or not 10 <= sum(c.isdigit() for c in found) <= 15 or not _announced(text, start):
        return False
    return MORE_DIGITS.match(text, stop) is None


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate and what stands around it.

    Lengths and counts end at HIGHEST, so that the number of different candidates stays small in any corpus.
    """
    start, kind, stop = span
    found, before, after = text[start:stop], text[max(0, start - 1) : start], text[stop : stop + 1]
    groups = DIGITS.findall(found)
    digits = [len(g) for g in groups]
    values = [
        kind, stop - start, sum(digits), len(digits), max(digits, default=0), min(digits, default=0),
        digits[0] if digits else 0, digits[-1] if digits else 0, found.count("."), found.count("-"), found.count(" "),
        found.count("("), found.count("@"), found.startswith("+"), kind == 2 and luhn("".join(groups)),
        before.isalnum(), after.isalnum(), before in ("+", ".", "-", "=", '"', "/"), after in (".", "-", '"', "/"),
        _announced(text, start), kind == 0 and HIDDEN_AT.search(found) is not None,
    ]
    return [min(float(v), HIGHEST) for v in values]


def labelled_candidates(text: str) -> Iterator[list[float]]:
    """Label (1: personal data by its format) and features of the candidates whose truth is known."""
    fixed, refused = format_matches(text)
    positive, negative = set(fixed), set(refused)
    unknown = [Cover([s for s in refused if s[1] == kind]) for kind in range(len(KINDS))]
    for span in candidates(text):
        if span in positive or span in negative or not unknown[span[1]].touches(span):
            yield [float(span in positive or other_format(text, span)), *features(text, span)]


@dataclass
class BoostedTrees:
    """Depth-two trees: (feature, cut, feature left, cut left, feature right, cut right, four values)."""

    trees: list[tuple] = field(default_factory=list)
    bias: float = 0.0

    @staticmethod
    def _leaf(tree: tuple, x: np.ndarray) -> np.ndarray:
        f, cut, left, left_cut, right, right_cut, _ = tree
        low = x[:, f] <= cut
        return np.where(low, x[:, left] > left_cut, 2 + (x[:, right] > right_cut))

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        for tree in self.trees:
            total += tree[-1][self._leaf(tree, x)]
        return 1 / (1 + np.exp(-total))

    def fit(self, x: np.ndarray, y: np.ndarray, copies: np.ndarray, rounds: int = 40, rate: float = 0.3) -> BoostedTrees:
        """Learn labels `y` from different rows `x`, each of which stands for a number of equal candidates."""
        share = np.clip(np.average(y, weights=copies), 1e-3, 1 - 1e-3)
        self.bias = float(np.log(share / (1 - share)))
        for _ in range(rounds):
            p = self.score(x)
            slope, curve = copies * (y - p), copies * (p * (1 - p) + 1e-6)
            f, cut = _best_cut(x, slope, curve)
            low = x[:, f] <= cut
            tree = (f, cut, *_best_cut(x[low], slope[low], curve[low]), *_best_cut(x[~low], slope[~low], curve[~low]), None)
            leaf = self._leaf(tree, x)
            values = np.bincount(leaf, slope, 4) / (np.bincount(leaf, curve, 4) + 1)
            self.trees.append((*tree[:-1], rate * values))
        return self


def _best_cut(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
    """The feature and value that split the rows with the largest gain."""
    best = (0.0, 0, np.inf)
    for f in range(x.shape[1]):
        values, group = np.unique(x[:, f], return_inverse=True)
        if len(values) > 1:
            g, h = np.cumsum(np.bincount(group, slope))[:-1], np.cumsum(np.bincount(group, curve))[:-1]
            gain = g**2 / (h + 1) + (slope.sum() - g) ** 2 / (curve.sum() - h + 1)
            i = int(gain.argmax())
            best = max(best, (float(gain[i]), f, float(values[i])))
    return best[1], best[2]


@dataclass
class SpanModel:
    trees: BoostedTrees
    thresholds: np.ndarray  # by kind

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The spans of fixed format, and all spans that are to be redacted."""
        fixed = fixed_spans(text)
        taken, cover = list(fixed), Cover(fixed)
        rest = [c for c in candidates(text) if np.isfinite(self.thresholds[c[1]]) and not cover.touches(c)]
        if rest:
            scores = self.trees.score(np.array([features(text, c) for c in rest], float))
            for score, span in sorted(zip(-scores, rest)):
                if -score >= self.thresholds[span[1]] and not cover.touches(span):
                    taken.append(span)
                    cover.add(span)
        return fixed, sorted(taken)


def count_candidates(docs: DataFrame) -> DataFrame:
    """Each different label and features among the candidates of all texts (row), with their number (copies)."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch):
                rows = Counter(tuple(row) for text in part.to_pylist() for row in labelled_candidates(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(list, rows), pa.list_(pa.float64())), pa.array(rows.values(), pa.int64())],
                    names=["row", "copies"],
                )

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(label, "row array<double>, copies bigint")
    return found.groupBy("row").agg(F.sum("copies").alias("copies"))


def train_span_model(docs: DataFrame) -> SpanModel:
    """Fit on the candidates of all documents; equal ones travel and count as one row with their number.

    Each half of them is held out once to find the thresholds. A kind with under 20 positive
    candidates, or without a negative one, adds no spans.
    """
    data = np.array(sorted((*r.row, r.copies) for r in count_candidates(docs).collect()))
    thresholds = np.full(len(KINDS), np.inf)
    if not len(data) or data[:, -1].sum() < 2 * MIN_POSITIVES:
        return SpanModel(BoostedTrees(), thresholds)
    x, y, copies = data[:, 1:-1], data[:, 0], data[:, -1]
    # Every other candidate belongs to the second half, so that equal ones are shared out evenly.
    ends = np.cumsum(copies)
    second = ends // 2 - (ends - copies) // 2
    halves = [copies - second, second]
    scores = [BoostedTrees().fit(x[h > 0], y[h > 0], h[h > 0]).score(x) for h in reversed(halves)]
    held, score = np.concatenate(halves), np.concatenate(scores)
    kind, positive = np.tile(x[:, 0], 2), np.tile(y, 2) * held
    for k in range(len(KINDS)):
        own = np.flatnonzero((kind == k) & (held > 0))
        own = own[np.argsort(-score[own], kind="stable")]
        right, seen, cut = np.cumsum(positive[own]), np.cumsum(held[own]), score[own]
        good = (right >= PRECISION * seen) & (np.append(cut[1:], -1) < cut) & (right >= MIN_POSITIVES)
        if good.any() and right[-1] < seen[-1]:
            last = np.flatnonzero(good)[-1]
            # Halfway to the next candidate, but never one that is more likely something else.
            thresholds[k] = max(0.5, (cut[last] + np.append(cut, 0)[last + 1]) / 2)
    return SpanModel(BoostedTrees().fit(x, y, copies), thresholds)


def span_list(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """doc_id, n_<kind> and base_spans of fixed format, and all spans, as kind:start:end lists.

    Offsets count characters, the end exclusive. A null text is empty.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                found = [model.spans(t) for t in texts.to_pylist()]
                counts = [pa.array([sum(s[1] == k for s in fixed) for fixed, _ in found], pa.int64()) for k in range(4)]
                lists = [pa.array([span_list(f[i]) for f in found], pa.string()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *counts, *lists],
                    names=["doc_id", *[f"n_{k}" for k in KINDS], "base_spans", "spans"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return texts.mapInArrow(find, f"doc_id bigint, {counts}, base_spans string, spans string")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """`docs` with every span in text replaced by its kind in angle brackets; null texts stay null."""

    def clean(text: str) -> str:
        out, at = [], 0
        for start, kind, stop in model.spans(text)[1]:
            if stop > at:
                out += [text[at : max(at, start)], f"<{KINDS[kind].upper()}>"]
                at = stop
        return "".join([*out, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for rows, texts in text_slices(batch):
                known = rows.column("text").is_valid().to_pylist()
                cleaned = [clean(t) if ok else None for t, ok in zip(texts.to_pylist(), known)]
                yield rows.set_column(place, "text", pa.array(cleaned, rows.schema.field("text").type))

    return docs.mapInArrow(run, docs.schema)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with a digest of the spans of fixed format."""
    docs = read_table(spark, root, "documents")
    found = find_personal_data(docs, train_span_model(docs))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
