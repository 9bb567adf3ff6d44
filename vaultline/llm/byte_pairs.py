"""Byte-pair encoding and decoding with the rank file of a public tokenizer.

Texts are split into words by the tokenizer's pattern. In each task, words not seen before go to an
in-process DuckDB as rows of (word, position, token). A recursive query joins neighbouring tokens with
the table of merges and contracts the pair of the lowest rank in each word, leftmost first, until no
pair is left; an ordered aggregation turns token ids back into bytes. Texts are then assembled from
their words' tokens, so a word that occurs a million times is merged once per task.

The vocabulary (under a megabyte, fixed) is read by the driver and sent along; nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.llm.text import as_row, sha256_hex, table

#: Split pattern of the byte_bpe_* rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most words whose tokens a task remembers; beyond it the memory is emptied and words are merged again.
REMEMBERED_WORDS = 1_000_000
#: Characters of text handled at a time, and bytes of new words per recursive query.
TEXT_BLOCK, WORD_BLOCK = 2_000_000, 200_000

#: Every way to make a token out of two others. A token is plain if no pair that it can form has a lower
#: rank than itself: then all its occurrences in a word may be merged at once with the same result.
MERGES_SQL = """
create table merges as
with cuts as (select piece, id, unnest(range(1, octet_length(piece)::int)) * 2 as cut from vocabulary),
pairs as (
    select l.id as l, r.id as r, t.id as token
    from cuts t
    join vocabulary l on hex(l.piece) = left(hex(t.piece), cut)
    join vocabulary r on hex(r.piece) = substr(hex(t.piece), cut + 1)
), odd as (select l as id from pairs where token < l union select r from pairs where token < r)
select l, r, token, token not in (select id from odd) as plain from pairs
"""

ENCODE_SQL = """
with recursive tokens(round, word, pos, token) as (
    select 0, word, pos, token from letters
    union all
    (with pairs as (
        select *, lead(token) over w as following, row_number() over w as i
        from tokens window w as (partition by word order by pos)
    ), found as (
        select word, i, m.token, plain from pairs p join merges m on p.token = m.l and p.following = m.r
    ), lowest as (
        select word, min(token::bigint << 32 | i) as best from found group by word
    ) {contract})
), last as (select word, max(round) as round from tokens group by word)
select word, pos, token from tokens join last using (word, round) order by word, pos
"""

#: Contracts the leftmost pair of the lowest rank in each word.
LEFTMOST = """
    select round + 1, word, pos, case when i = (best & 4294967295) then (best >> 32)::int else token end
    from pairs join lowest using (word) where i <> (best & 4294967295) + 1
"""

#: Long words would take a round for every merge. Here all pairs of the lowest rank are contracted in
#: one round where the token is plain; in a run of overlapping pairs, every second one.
ALL_LOWEST = """
    , runs as (
        select word, i, token, plain, i - row_number() over (partition by word order by i) as run, best
        from found join lowest using (word) where token = best >> 32
    ), merged as (
        select word, i, token
        from (select *, row_number() over (partition by word, run order by i) as nth from runs)
        where case when plain then nth % 2 = 1 else i = (best & 4294967295) end
    )
    select round + 1, p.word, pos, coalesce(a.token, p.token)
    from pairs p
    join lowest using (word)
    left join merged a on a.word = p.word and a.i = p.i
    left join merged b on b.word = p.word and b.i = p.i - 1
    where b.i is null
"""
#: Bytes from which a word counts as long.
LONG_WORD = 48

#: Bytes of each text from its tokens in order.
DECODE_SQL = """
select text, string_agg(hex(piece), '' order by pos) as bytes
from ids join vocabulary on id = token group by text order by text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ids of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _gather(index: np.ndarray, starts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[starts[i]:starts[i + 1]]`` for every i of ``index``, and their lengths."""
    lengths = starts[index + 1] - starts[index]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[index] - (ends - lengths), lengths)
    return values[at], lengths


class WordTokens:
    """The tokens of words, merged by DuckDB the first time a word is met."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb

        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB"})
        vocabulary = pa.table({"piece": pa.array(self.ranks, pa.binary()), "id": pa.array(self.ranks.values(), pa.int32())})
        self.db.register("given", vocabulary)
        self.db.execute("create table vocabulary as select * from given")
        self.db.execute(MERGES_SQL)
        self.forget()

    def forget(self) -> None:
        """Remember only the words that are tokens themselves."""
        self.index: dict[str, int] = {}
        ids = []
        for piece, rank in self.ranks.items():
            try:
                self.index[piece.decode()] = len(ids)
            except UnicodeDecodeError:
                continue
            ids.append(rank)
        self.ids, self.id_starts = np.array(ids, np.int32), np.arange(len(ids) + 1)
        self.decoded, self.byte_starts = self._decode(self.ids, self.id_starts)

    def _decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        self.db.register("ids", pa.table({"text": texts, "pos": np.arange(len(ids)), "token": ids}))
        rows = self.db.sql(DECODE_SQL).to_arrow_table()
        lengths = np.zeros(len(starts), np.int64)
        hexed = rows.column("bytes").to_pylist()
        lengths[rows.column("text").to_numpy() + 1] = [len(x) // 2 for x in hexed]
        return np.frombuffer(bytes.fromhex("".join(hexed)), np.uint8), np.cumsum(lengths)

    def _encode(self, words: list[bytes], contract: str) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        letters = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        self.db.register("letters", pa.table({"word": word, "pos": np.arange(len(word), dtype=np.int32), "token": letters}))
        rows = self.db.sql(ENCODE_SQL.format(contract=contract)).to_arrow_table()
        counts = np.bincount(rows.column("word").to_numpy(), minlength=len(words))
        return rows.column("token").to_numpy(), np.concatenate([[0], np.cumsum(counts)])

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.index]
        if len(self.index) + len(new) > REMEMBERED_WORDS:
            self.forget()
            new = [w for w in words if w not in self.index]
        encoded = [w.encode() for w in new]
        for long in (False, True):
            some = [(w, e) for w, e in zip(new, encoded) if (len(e) >= LONG_WORD) == long]
            self._learn([w for w, _ in some], [e for _, e in some], ALL_LOWEST if long else LEFTMOST)

    def _learn(self, new: list[str], encoded: list[bytes], contract: str) -> None:
        at = 0
        while at < len(new):
            end, size = at, 0
            while end < len(new) and (end == at or size + len(encoded[end]) <= WORD_BLOCK):
                size += len(encoded[end])
                end += 1
            ids, starts = self._encode(encoded[at:end], contract)
            decoded, byte_starts = self._decode(ids, starts)
            for i, w in enumerate(new[at:end], len(self.id_starts) - 1):
                self.index[w] = i
            self.id_starts = np.concatenate([self.id_starts, starts[1:] + self.id_starts[-1]])
            self.byte_starts = np.concatenate([self.byte_starts, byte_starts[1:] + self.byte_starts[-1]])
            self.ids, self.decoded = np.concatenate([self.ids, ids]), np.concatenate([self.decoded, decoded])
            at = end

    def encode(self, texts: list[list[str]]) -> tuple[pa.Array, pa.Array]:
        """Token ids of each text, given as its words, and the bytes that they decode to."""
        self.learn({w for text in texts for w in text})
        known = self.index
        index = np.array([known[w] for text in texts for w in text], np.int64)
        ends = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        ids, counts = _gather(index, self.id_starts, self.ids)
        decoded, sizes = _gather(index, self.byte_starts, self.decoded)
        offsets = [np.concatenate([[0], np.cumsum(n)])[ends].astype(np.int32) for n in (counts, sizes)]
        return (
            pa.ListArray.from_arrays(pa.array(offsets[0]), pa.array(ids, pa.int32())),
            pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets[1]), pa.py_buffer(decoded)]),
        )


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Each row as ``row`` with ``token_ids`` and ``decoded``, the bytes those ids stand for.

    No special tokens are recognised. A null or empty text has no tokens; repeated rows are encoded each;
    texts and words of any length are encoded whole.
    """
    frame = docs.select(as_row(docs), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        words = regex.compile(pattern)
        tokens = WordTokens(vocabulary.value)
        try:
            for batch in batches:
                sizes = np.cumsum(pa.compute.utf8_length(batch.column("text")).to_numpy(zero_copy_only=False))
                at = 0
                while at < batch.num_rows:
                    done = sizes[at - 1] if at else 0
                    end = max(at + 1, int(np.searchsorted(sizes, done + TEXT_BLOCK)))
                    part = batch.slice(at, end - at)
                    ids, decoded = tokens.encode([words.findall(t) for t in part.column("text").to_pylist()])
                    yield pa.RecordBatch.from_arrays([part.column("row"), ids, decoded], ["row", "token_ids", "decoded"])
                    at = end
        finally:
            tokens.db.close()  # the worker process lives on, for other tasks

    schema = T.StructType(
        [frame.schema["row"], T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())]
    )
    return frame.mapInArrow(run, schema)


def byte_pair_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count, and digests of the token ids and of the decoded bytes, of every document.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        F.col("row.doc_id").alias("doc_id"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256_hex(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256_hex(F.col("decoded")).alias("decoded_sha256"),
    )
