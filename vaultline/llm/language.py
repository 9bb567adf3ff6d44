"""Language of texts that may switch between languages, by a linear-chain conditional random field.

Words stand between white space; scripts that write none, and very long words, are cut into pieces.
Every word has a potential for each language, from its affixes, character n-grams, the word itself and the
languages in whose lexicon of frequent words it stands;
neighbouring words are tied by learned transition weights, so a loan word does not end a sentence's
language but a quoted paragraph does. Forward-backward gives each word's language probabilities, and
the text's language is that of most of its words.

The model is fitted on a bounded sample of labelled texts. It is a few megabytes and is sent to the
tasks; texts are never shuffled.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.quality_classifier import held_out
from vaultline.llm.text import table

#: Labelled texts that the model is fitted on, shared evenly by the languages, and the least share of each.
TRAINING_TEXTS, TEXTS_PER_LANGUAGE = 3_000, 100
#: Most frequent words of each language that make its lexicon.
LEXICON = 300
#: Hash buckets of word features.
BUCKETS = 1 << 17
#: Words handled at a time, and most words whose potentials a task remembers.
WORD_BLOCK, REMEMBERED_WORDS = 1_000_000, 500_000
#: Language of texts without a letter.
UNDETERMINED = "und"
#: Longest word; longer ones are cut.
LONGEST_WORD = 40
#: About a word of the scripts without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{1,4}")


def split_words(text: str) -> list[str]:
    """The words of a text; together they hold all of its characters but white space."""
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", text)
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]


def word_features(word: str, lexicon: dict[str, list[str]]) -> list[int]:
    """Buckets of a word's features; none for a word without letters. ``lexicon``: languages by frequent word."""
    core = "".join(c for c in word.lower() if c.isalpha())
    if not core:
        return []
    edged = f"^{core}$"
    named = {"w" + core, "p" + core[:3], "s" + core[-3:], "t" + core[-2:]} | {edged[i : i + 3] for i in range(len(edged) - 2)}
    named.update(f"l{lang}" for lang in lexicon.get(core, ()))
    return [zlib.crc32(f.encode()) % BUCKETS for f in named]


@dataclass
class LanguageModel:
    """Feature weights (buckets x languages) and transition probabilities between neighbouring words."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, list[str]]

    def potentials(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language potentials of words (equal for words without letters), and whether they have letters."""
        buckets = [word_features(w, self.lexicon) for w in words]
        sizes = np.array([len(b) for b in buckets], np.int64)
        totals = np.zeros((len(words), len(self.languages)), np.float32)
        if sizes.any():
            rows = self.weights[np.concatenate([np.array(b, np.int64) for b in buckets if b])]
            full = np.flatnonzero(sizes)
            totals[full] = np.add.reduceat(rows, np.cumsum(sizes[full]) - sizes[full], axis=0)
        totals = np.exp(totals - totals.max(axis=1, keepdims=True))
        return np.maximum(totals / totals.sum(axis=1, keepdims=True), 1e-6).astype(np.float32), sizes > 0

    def marginals(self, potentials: np.ndarray, lengths: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
        """Language probabilities of each word, by forward-backward over all texts at once.

        The expected numbers of steps from one language to another are added to ``pairs``.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        longest = int(lengths.max(initial=0))
        going = np.searchsorted(-lengths[order], -np.arange(longest), side="left")  # texts longer than t
        forward = potentials.copy()
        state = None
        for t in range(longest):
            at = starts[: going[t]] + t
            if t:
                forward[at] *= state[: going[t]] @ self.transitions
            state = forward[at] / forward[at].sum(axis=1, keepdims=True)
            forward[at] = state
        back = np.ones((len(lengths), len(self.languages)), np.float32)
        for t in range(longest - 2, -1, -1):
            n = going[t + 1]
            ahead = potentials[starts[:n] + t + 1] * back[:n]
            onward = ahead @ self.transitions.T
            if pairs is not None:
                here = forward[starts[:n] + t]
                pairs += self.transitions * ((here / (here * onward).sum(axis=1, keepdims=True)).T @ ahead)
            back[:n] = onward / onward.sum(axis=1, keepdims=True)
            forward[starts[:n] + t] *= back[:n]
        return forward / forward.sum(axis=1, keepdims=True)


def frequent_words(texts: list[tuple[str, str]]) -> dict[str, list[str]]:
    """The languages in which a word is among the ``LEXICON`` most frequent ones."""
    counts: dict[str, Counter] = {}
    for text, lang in texts:
        counts.setdefault(lang, Counter()).update("".join(c for c in w if c.isalpha()) for w in text.lower().split())
    lexicon: dict[str, list[str]] = {}
    for lang, words in sorted(counts.items()):
        for word, _ in words.most_common(LEXICON):
            lexicon.setdefault(word, []).append(lang)
    return lexicon


def fit_language_model(texts: list[tuple[str, str]]) -> LanguageModel:
    """A model from (text, language) pairs.

    The words of a text start with its language as their label. Weights are fitted to that by gradient
    descent on the distinct words; transitions are then re-estimated from the steps between languages that
    the chain expects, which lets words of another language in a text keep it. Without texts, the model
    knows no language.
    """
    languages = sorted({lang for _, lang in texts})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((0, 0)), {})
    lexicon = frequent_words(texts)
    index: dict[str, int] = {}
    split = [[index.setdefault(w, len(index)) for w in split_words(text)] for text, _ in texts]
    counts = np.zeros((len(index), len(languages)))
    for words, (_, lang) in zip(split, texts):
        np.add.at(counts[:, languages.index(lang)], words, 1)
    counts /= np.maximum(counts.sum(axis=0), 1)  # a language counts as much with few texts as with many
    weight = np.sqrt(counts.sum(axis=1) * len(index))[:, None]
    target = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-12)
    buckets = [word_features(w, lexicon) for w in index]
    word = np.repeat(np.arange(len(index)), [len(b) for b in buckets])
    bucket = np.array([f for b in buckets for f in b], np.int64)
    weights = np.zeros((BUCKETS, len(languages)))
    scale = np.ones(BUCKETS)
    for _ in range(40):
        z = np.stack([np.bincount(word, weights[bucket, k], len(index)) for k in range(len(languages))], axis=1)
        p = np.exp(z - z.max(axis=1, keepdims=True))
        error = weight * (target - p / p.sum(axis=1, keepdims=True))
        gradient = np.stack([np.bincount(bucket, error[word, k], BUCKETS) for k in range(len(languages))], axis=1)
        scale += (gradient**2).sum(axis=1)
        weights += 0.5 * gradient / np.sqrt(scale)[:, None]
    k = len(languages)
    model = LanguageModel(languages, weights.astype(np.float32), np.full((k, k), 0.05 / max(1, k - 1), np.float32), lexicon)
    np.fill_diagonal(model.transitions, 0.95)
    known, _ = model.potentials(list(index))
    lengths = np.array([len(s) for s in split])
    flat = np.array([w for s in split for w in s], np.int64)
    for _ in range(3):
        pairs = np.eye(k) + 0.1
        model.marginals(known[flat], lengths, pairs)
        model.transitions = (pairs / pairs.sum(axis=1, keepdims=True)).astype(np.float32)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``language``, its ``score`` (share of the words' probability) and ``shares`` of all languages.

    Texts that are null or have no letter are ``und`` with score 0, and so are all where the model knows no
    language. Repeated rows are judged each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        index: dict[str, int] = {}
        known, lettered = model.potentials([])

        def judge(ids: pa.Array, texts: list[list[str]]) -> pa.RecordBatch:
            nonlocal index, known, lettered
            if len(index) > REMEMBERED_WORDS:
                index, (known, lettered) = {}, model.potentials([])
            new = list({w for t in texts for w in t if w not in index})
            index |= zip(new, range(len(index), len(index) + len(new)))
            potentials, letters = model.potentials(new)
            known, lettered = np.concatenate([known, potentials]), np.concatenate([lettered, letters])
            lengths = np.array([len(t) for t in texts])
            flat = np.fromiter((index[w] for t in texts for w in t), np.int64, lengths.sum())
            counted = model.marginals(known[flat], lengths) * lettered[flat, None]
            text = np.repeat(np.arange(len(texts)), lengths)
            totals = np.stack([np.bincount(text, counted[:, k], len(texts)) for k in range(len(model.languages))], axis=1)
            sums = totals.sum(axis=1)
            shares = totals / np.maximum(sums, 1e-9)[:, None]
            best = [model.languages[i] if s > 0 else UNDETERMINED for i, s in zip(shares.argmax(axis=1), sums)]
            rows = pa.FixedSizeListArray.from_arrays(pa.array(shares.ravel(), pa.float64()), shares.shape[1]).cast(pa.list_(pa.float64()))
            score = np.minimum(shares.max(axis=1), 1.0)
            return pa.RecordBatch.from_arrays([ids, pa.array(best, pa.string()), pa.array(score), rows], ["id", "language", "score", "shares"])

        for batch in batches:
            at, texts, size = 0, [], 0
            for text in batch.column("text").to_pylist():
                texts.append(split_words(text or ""))
                size += len(texts[-1])
                if size >= WORD_BLOCK:
                    yield judge(batch.column("id").slice(at, len(texts)), texts)
                    at, texts, size = at + len(texts), [], 0
            if texts:
                yield judge(batch.column("id").slice(at, len(texts)), texts)

    frame = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    if not model.languages:
        nothing = F.array().cast("array<double>").alias("shares")
        return frame.select("id", F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), nothing)
    return frame.mapInArrow(run, "id bigint, language string, score double, shares array<double>")


def language_runs(text: str, model: LanguageModel) -> list[tuple[str, str]]:
    """A text that switches between languages, cut into runs of words of one language: (language, words)."""
    words = split_words(text)
    if not words or not model.languages:
        return [(UNDETERMINED, " ".join(words))] if words else []
    best = model.marginals(model.potentials(words)[0], np.array([len(words)])).argmax(axis=1)
    runs = np.split(np.arange(len(words)), np.flatnonzero(np.diff(best)) + 1)
    return [(model.languages[best[run[0]]], " ".join(words[i] for i in run)) for run in runs]


def training_texts(labelled: DataFrame) -> list[tuple[str, str]]:
    """(text, language) pairs drawn from the whole table, about as many of each ``lang``; rare ones in full."""
    counts = dict(labelled.groupBy("lang").count().collect())
    each = max(TEXTS_PER_LANGUAGE, TRAINING_TEXTS // max(1, len(counts)))
    sample = labelled.select("text", "lang").sampleBy("lang", {lang: min(1.0, each / n) for lang, n in counts.items()}, seed=3)
    return [(r["text"], r["lang"]) for r in sample.collect()]


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    labelled = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = identify_languages(docs, fit_language_model(training_texts(labelled)))
    return found.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )
