"""Finding and redacting personal data and secrets in documents.

Fixed formats (e-mail and IP addresses, card numbers that pass their checksum, international phone
numbers) are always taken. Beyond them, high-recall generators propose spans that merely look like a
phone number or a credential. Gradient-boosted trees score all of them by their form and context: how many
signs speak for the kind (a known format or checksum, a word such as ``tel`` or ``password`` before it) and
how many against it (a date, a hash, plain words). A threshold per kind, calibrated on texts the trees have
not seen, selects the spans to redact; of overlapping spans the likeliest is kept.

No corpus comes with labelled spans, so the trees learn from the proposals whose signs tell what they are.
Each is also shown without these signs, because many spans have none.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.llm.text import as_row, sha256_hex, table

#: Kinds in the order of the results; the first four are fixed formats, ``secret`` is only proposed.
KINDS = ["email", "ip", "card", "phone", "secret"]
#: Texts that the trees are fitted to, drawn from the whole table.
TRAINING_TEXTS = 20_000
#: Share of calibration proposals above the threshold that must be right.
PRECISION = 0.95
#: Features of a span's context, which come after those of its form.
CONTEXT = 4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NUMBER = re.compile(r"\(?[0-9][\x20().0-9-]{7,}[0-9]")
_CREDENTIAL = re.compile(r"[A-Za-z0-9_+/-]{16,}={0,2}")
#: Names whose values are credentials.
_SECRET_NAME = re.compile(r"((token|key|secret|passw(or)?d|credential|auth)\W{0,3}[=:]\W{0,3}|\bbearer\s+)$", re.IGNORECASE)
#: Keys that their issuers mark by a prefix, and signed web tokens.
_KNOWN_KEY = re.compile(
    r"(AKIA|ASIA)[0-9A-Z]{16}|gh[opsur]_[A-Za-z0-9]{30,}|github_pat_\w{30,}|glpat-[\w-]{20,}|AIza[\w-]{35}|npm_[A-Za-z0-9]{30,}"
    r"|[prs]k_(live|test)_[A-Za-z0-9]{16,}|sk-(proj-|ant-)?[A-Za-z0-9]{20}[\w-]*|xox[abeprs]-[\w-]{10,}|eyJ[\w-]{13,}"
)
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(\x20?[A-Z0-9]{4}){2,7}(\x20?[A-Z0-9]{1,3})?\b")
_HASH_NAME = re.compile(r"\b(commit|revision|sha-?[0-9]*|md5|hash|digest|checksum|etag)\W{0,4}$", re.IGNORECASE)
#: National phone numbers: an area code in brackets, three groups with equal marks, or groups after a leading zero.
_NATIONAL = re.compile(
    r"(?<![\w+])(\([0-9]{2,5}\)[\x20-]?[0-9]{3,4}([\x20.-]?[0-9]{2,5}){1,2}|(1[\x20.-])?[2-9][0-9]{2}([.-])[0-9]{3}\4[0-9]{4}"
    r"|(?<![0-9][\x20.-])0[0-9]{1,4}([\x20-][0-9]{2,8}){1,5}|(?<![0-9][\x20.-])0[0-9](\.[0-9]{2}){4})(?![\w]|[.-][0-9])"
)
_PHONE_WORD = re.compile(
    r"\b(tel|t[eé]l[eéè](f|ph)on\w*|phone|call|fax|mobile?|mobil|cell|handy|whatsapp|sms|ring|dial|anruf\w*|appele[rz]|ll[aá]m\w+|m[oó]vil)\b[^0-9]{0,12}$",
    re.IGNORECASE,
)
_OTHER_NUMBER = re.compile(r"(\b(isbn|issn|doi|order|invoice|id|version|ticket|serial)\W{0,3}(no\W{0,2})?|[#$€£])$", re.IGNORECASE)
_DATE = re.compile(r"\b([0-9]{1,2}[.-][0-9]{1,2}[.-](19|20)[0-9]{2}|(19|20)[0-9]{2}[.-][0-9]{1,2}[.-][0-9]{1,2})\b")
_COUNTRY_CODE = re.compile(r"[0-9]{1,3}[\x20.-]+(?=[(0-9])")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's last digit is its right check digit."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def fixed_format_spans(text: str) -> list[Span]:
    """Addresses and numbers of fixed formats, per kind from left to right without overlaps."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            spans.append(("email", start, done := domain.end()))
        at = text.find("@", at + 1)
    if not _DIGIT.search(text):
        return spans
    for run in _DOTTED.finditer(text) if "." in text else ():
        if run[0].count(".") >= 3:
            for m in _IP.finditer(text, run.start(), run.end()):
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                    spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            spans.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def iban(text: str) -> bool:
    """Whether a bank account number's check digits are right."""
    value = text.replace(" ", "")
    return len(value) >= 15 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Places of bank account numbers; capitals that follow one are not part of it."""
    for m in _IBAN.finditer(text):
        value = m[0]
        while " " in value and not iban(value):
            value = value.rpartition(" ")[0]
        if iban(value):
            yield m.start(), m.start() + len(value)


Signs = tuple[bool | None, int, int]


def _phone_signs(value: str, before: str, after: str) -> Signs:
    """What a number's surroundings say of it, or None where nothing tells; and how many signs speak for and
    against a phone number."""
    piece = bool(re.search(r"\w", before[-1:] + after))
    abroad = before.endswith("+")
    other = bool(_DATE.search(value) or _IP.fullmatch(value) or luhn(_digits(value)) and len(_digits(value)) >= 13)
    national, called = bool(_NATIONAL.fullmatch(value)), bool(_PHONE_WORD.search(before))
    counted = bool(_OTHER_NUMBER.search(before) or re.fullmatch(r"[0-9]+\.[0-9]+", value))
    label = None
    if piece or (other and not abroad):
        label = False
    elif abroad or national or called:
        label = True
    elif counted:
        label = False
    return label, abroad + national + called, piece + other + counted


def _secret_signs(value: str, before: str) -> Signs:
    """The same for a credential."""
    named, known = bool(_SECRET_NAME.search(before)), bool(_KNOWN_KEY.fullmatch(value) or _IBAN.fullmatch(value) and iban(value))
    letters = sum(c.isalpha() for c in value)
    in_words = sum(map(len, re.findall(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}", value)))
    wordlike = in_words >= 0.8 * letters and len(re.findall(r"[0-9]+", value)) <= 3
    against = (not letters or wordlike) + bool(_HASH_NAME.search(before))
    return True if named or known else False if against else None, named + known, against


def _form(kind: str, value: str) -> list[float]:
    """Features of a span by itself."""
    runs = re.findall(r"[0-9]+", value)
    return [
        float(kind == "secret"),
        float(len(value)),
        len(_digits(value)) / len(value),
        len(set(value)) / len(value),
        sum(c in "abcdefABCDEF" for c in value) / len(value),
        sum(c.isupper() for c in value) / len(value),
        float(len(runs)),
        float(max(map(len, runs), default=0)),
        float("(" in value),
    ]


def proposals(text: str) -> list[tuple[Span, list[float], bool | None]]:
    """Spans that may be phone numbers or credentials, their features, and what they are where signs tell."""
    if not _DIGIT.search(text):
        return []
    found = {("secret", *at) for at in _accounts(text)}
    found |= {("phone", m.start(), m.end()) for p in (_NATIONAL, _NUMBER) for m in p.finditer(text)}
    found |= {("secret", m.start(), m.end()) for m in _CREDENTIAL.finditer(text)}
    proposed = []
    for kind, start, end in sorted(found):
        value = text[start:end]
        digits = len(_digits(value))
        if not digits or kind == "phone" and not 9 <= digits <= 15:
            continue
        before, after = text[max(0, start - 24) : start], text[end : end + 1]
        label, good, bad = _phone_signs(value, before, after) if kind == "phone" else _secret_signs(value, before)
        quoted, assigned = before[-1:] in ('"', "'") and after == before[-1:], before.rstrip(" \"'")[-1:] in ("=", ":")
        context = [float(quoted), float(assigned), float(good), float(bad)]
        proposed.append(((kind, start, end), [*_form(kind, value), *context], label))
    return proposed


def examples(text: str) -> list[tuple[str, list[float], bool]]:
    """Kind, features and label of the proposals whose signs tell what they are.

    Each is also given without its context, and phone numbers without their country code, so that the trees
    learn to tell spans by their form where there are no signs.
    """
    found = []
    for (kind, start, end), features, label in proposals(text):
        if label is not None:
            value = text[start:end]
            if label and kind == "phone" and text[start - 1 : start] == "+":
                value = _COUNTRY_CODE.sub("", value, count=1)
            found += [(kind, features, label), (kind, [*_form(kind, value), *[0.0] * CONTEXT], label)]
    return found


@dataclass
class BoostedTrees:
    """Logistic gradient boosting with trees of two levels."""

    rounds: int = 30
    rate: float = 0.3
    bias: float = -10.0
    trees: list[tuple] = field(default_factory=list)

    @staticmethod
    def _split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
        """Feature and threshold that lower the loss most."""
        best, gain = (0, np.inf), -np.inf
        for f in range(x.shape[1]):
            for t in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[:-1])) if len(x) else ():
                right = x[:, f] > t
                g, h = gradient[right].sum(), weight[right].sum()
                score = g**2 / (h + 1) + (gradient.sum() - g) ** 2 / (weight.sum() - h + 1)
                if score > gain:
                    best, gain = (f, float(t)), score
        return best

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        if not y.any():
            return self
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.bias = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.bias)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, p * (1 - p)
            root = self._split(x, gradient, weight)
            side = (x[:, root[0]] > root[1]).astype(int)
            children = [self._split(x[side == s], gradient[side == s], weight[side == s]) for s in (0, 1)]
            leaf = self._leaf(x, root, children)
            values = [self.rate * gradient[leaf == k].sum() / (weight[leaf == k].sum() + 1) for k in range(4)]
            self.trees.append((root, children, np.array(values)))
            score += self.trees[-1][2][leaf]
        return self

    @staticmethod
    def _leaf(x: np.ndarray, root: tuple, children: list[tuple]) -> np.ndarray:
        right = x[:, root[0]] > root[1]
        return np.where(right, 2 + (x[:, children[1][0]] > children[1][1]), x[:, children[0][0]] > children[0][1]).astype(int)

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.bias)
        for root, children, values in self.trees:
            score += values[self._leaf(x, root, children)]
        return 1 / (1 + np.exp(-score))


@dataclass
class Detector:
    """Fixed formats plus the proposals that the trees accept."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(cls, texts: list[str]) -> "Detector":
        """Trees from four fifths of the texts, thresholds from the rest.

        Of a kind without positive examples, nothing is added.
        """
        rows = [(i % 5 == 0, *e) for i, text in enumerate(texts) for e in examples(text)]
        if not rows:
            return cls(BoostedTrees(), dict.fromkeys(KINDS, 1.0))
        held, kinds = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        x, y = np.array([r[2] for r in rows]), np.array([r[3] for r in rows], float)
        # Signs must count for forms, too, that no text of the sample has: show them with the forms of others.
        mixed = x.copy()
        mixed[:, 1:-CONTEXT] = x[np.random.default_rng(5).permutation(len(x)), 1:-CONTEXT]
        shown = ~held & (x[:, -CONTEXT:] != 0).any(axis=1)
        trees = BoostedTrees().fit(np.concatenate([x[~held], mixed[shown]]), np.concatenate([y[~held], y[shown]]))
        p, thresholds = trees.probability(x), {}
        for kind in ("phone", "secret"):
            at = (held if held.sum() > 50 else np.ones_like(held)) & (kinds == kind)
            order = np.argsort(-p[at], kind="stable")
            right = np.cumsum(y[at][order]) / np.arange(1, at.sum() + 1)
            good = np.flatnonzero(right >= PRECISION)
            thresholds[kind] = max(0.5, float(p[at][order][good[-1]])) if len(good) else 1.0
        return cls(trees, thresholds)

    def spans(self, text: str) -> list[Span]:
        """All spans of a text by kind, then start; those added overlap no other."""
        found = fixed_format_spans(text)
        proposed = proposals(text)
        if proposed:
            p = self.trees.probability(np.array([f for _, f, _ in proposed]))
            # Fixed spans may overlap each other; merged, they are in order by start and by end.
            taken: list[tuple[int, int]] = []
            for _, start, end in sorted(found, key=lambda s: s[1:]):
                if taken and start < taken[-1][1]:
                    start, end = taken[-1][0], max(end, taken.pop()[1])
                taken.append((start, end))
            for i in np.argsort(-p, kind="stable"):
                kind, start, end = proposed[i][0]
                at = bisect(taken, (start, end))
                free = (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0])
                if p[i] >= self.thresholds[kind] and free:
                    found.append((kind, start, end))
                    taken.insert(at, (start, end))
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind, as in ``<email>``; overlapping spans go together."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def fit_detector(docs: DataFrame, text_col: str = "text") -> Detector:
    """A detector fitted to a random sample of about ``TRAINING_TEXTS`` texts that hold a digit."""
    texts = docs.select(F.col(f"`{text_col}`").alias("text")).where(F.col("text").rlike("[0-9]"))
    share = min(1.0, TRAINING_TEXTS / max(1, texts.count()))
    return Detector.fit([r["text"] for r in texts.sample(share, seed=7).toLocalIterator()])


def find_personal_data(docs: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """Each row as ``row`` with ``fixed`` and ``spans`` (structs of kind, start, end in characters) and the
    ``redacted`` text.

    A null text has no spans and stays null; an empty one stays empty. Repeated rows are treated alike.
    """
    frame = docs.select(as_row(docs), F.col(f"`{text_col}`").alias("text"))
    span = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    schema = T.StructType([frame.schema["row"], T.StructField("fixed", span), T.StructField("spans", span), T.StructField("redacted", T.StringType())])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": k, "start": s, "end": e} for k, s, e in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed, spans, redacted = [], [], []
            for text in batch.column("text").to_pylist():
                all_spans = detector.spans(text or "")
                fixed.append(named(sorted(fixed_format_spans(text or ""), key=lambda s: (KINDS.index(s[0]), s[1]))) if all_spans else [])
                spans.append(named(all_spans))
                redacted.append(redact(text, all_spans) if all_spans else text)
            columns = [batch.column("row"), pa.array(fixed, kind), pa.array(spans, kind), pa.array(redacted, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "fixed", "spans", "redacted"])

    return frame.mapInArrow(run, schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed formats, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_detector(docs))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [_count(kind) for kind in KINDS[:4]]
    return found.select(
        F.col("row.doc_id").alias("doc_id"), *counts, sha256_hex(joined("fixed")).alias("base_sha256"), joined("spans").alias("spans")
    )


def _count(kind: str):
    return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
