"""Near-duplicate documents by the Jaccard similarity of their word shingles, joined exactly.

1. Every document becomes its set of distinct five-word shingles (64-bit hashes). Similar sets have many
   shingles in common already among the 5/12 with the smallest hashes, so those are counted first, and
   documents that share too few of them with any other have no partner and need nothing further; in most
   corpora that is nearly every document. Of the others, all shingles are counted over all documents left.
2. Shingles are ordered from rare to common. Two similar sets must share one within their prefixes, the
   first quarter. Documents with the same prefix and size form one group, and only groups are matched:
   by a common prefix shingle, with sizes and positions that still allow enough overlap. Matches are
   kept as spanning links, not as all pairs, so a group of ten thousand copies costs ten thousand rows.
3. The matched groups are expanded and their members compared exactly, equal sets only once. Members of
   a large cluster are compared in pairs of blocks of bounded size.

The links found make components; copies are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.llm.components import connected_components
from vaultline.llm.text import SPACED_WORD, ascii_lower, staged, table, words_of
from vaultline.operators.broadcast import checked_broadcast

#: Words in a shingle.
SHINGLE = 5
#: Shingle hashes of one block of documents that are compared with another block in one task.
BLOCK_SHINGLES = 1 << 18


def similar(common, size_a, size_b):
    """Whether sets with this many common elements have a Jaccard similarity of at least 3/4."""
    return 7 * common >= 3 * (size_a + size_b)


def _mixed(values: np.ndarray) -> np.ndarray:
    """The values with all their bits spread (finaliser of a 64-bit hash)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_sets(words: pa.ListArray) -> list[np.ndarray]:
    """The distinct shingle hashes of each document, given the hashes of its words.

    A document with fewer words than a shingle has one, of all its words; one without words has none.
    """
    starts = words.offsets.to_numpy()
    flat = words.values.to_numpy(zero_copy_only=False).view(np.uint64)
    first, last = starts[0], starts[-1]
    padded = np.concatenate([flat[first:last], np.zeros(SHINGLE, np.uint64)])
    n = last - first
    hashes = np.zeros(n, np.uint64)
    for j in range(SHINGLE):
        hashes = _mixed(hashes + padded[j : n + j])
    sets = []
    for a, b in zip((starts[:-1] - first).tolist(), (starts[1:] - first).tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(hashes[a : b - SHINGLE + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for word in padded[a:b]:
                short = _mixed(np.array([short + word]))[0]
            sets.append(np.array([short], np.uint64))
        else:
            sets.append(np.array([], np.uint64))
    return sets


def _one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) where rows that share an id are one document with the smallest of their texts."""
    repeated = staged(docs.groupBy("id").count().where("count > 1").select("id"), "repeated_ids")
    if repeated.isEmpty():
        return docs
    repeated = checked_broadcast(repeated)
    once = docs.join(repeated, "id", "left_anti")
    return once.unionByName(docs.join(repeated, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")))


def _head_size(size):
    """How many of the smallest hashes of a set are counted first."""
    return size // 4 + size // 6 + 1


def _shingled(docs: DataFrame, part: str = "none") -> DataFrame:
    """``id`` and ``size`` of every set, with its ``hashes``: ``none``, the ``head`` or ``all`` of them."""
    words = words_of(ascii_lower(F.col("text")), SPACED_WORD)
    frame = docs.select("id", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                sets = shingle_sets(rows.column("words"))
                columns = [rows.column("id"), pa.array([len(s) for s in sets], pa.int32())]
                if part != "none":
                    sets = [s[: _head_size(len(s))] for s in sets] if part == "head" else sets
                    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["id", "size", "hashes"][: len(columns)])

    return frame.mapInArrow(run, "id bigint, size int" + ", hashes array<bigint>" * (part != "none"))


def _digest(*columns: Column | str) -> Column:
    """Two independent 64-bit hashes of the columns, to group by instead of long arrays."""
    return F.struct(*[F.xxhash64(F.lit(seed), *columns) for seed in (1, 2)])


def _shared_postings(docs: DataFrame, part: str) -> DataFrame:
    """``id``, ``size``, ``hash`` and its number of ``docs`` for every shingle that several documents hold."""
    postings = _shingled(docs, part).select("id", "size", F.explode("hashes").alias("hash"))
    return postings.withColumn("docs", F.count(F.lit(1)).over(Window.partitionBy("hash"))).where("docs > 1")


def _with_partners(docs: DataFrame) -> DataFrame:
    """Ids of the documents that may be similar to another, judged by the smallest hashes of their sets.

    Sets of sizes s and t have at least 3/4 max(s, t) in common, so they differ from their common part by
    at most s/4 and t/4. Their first s/4 + k and t/4 + k hashes then have at least k in common, k being a
    sixth of the smaller size, which is at least an eighth of the larger.
    """
    shared = _shared_postings(docs, "head").groupBy("id").agg(F.first("size").alias("size"), F.count(F.lit(1)).alias("n"))
    return shared.where("n > floor(ceil(0.75 * size) / 6)").select("id")


def _shared_sets(docs: DataFrame) -> DataFrame:
    """Documents that share at least 3/4 of their set: ``id``, ``size``, ``hashes`` from rare to common.

    ``all`` and ``first`` are digests of the whole set and of its prefix; a set with a shingle that no other
    has equals no other, so its digests hold its id.
    """
    partners = staged(_with_partners(docs), "with_partners")
    shared = _shared_postings(docs.join(checked_broadcast(partners), "id", "left_semi"), "all").repartition("id")
    shared = shared.groupBy("id").agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("docs", "hash"))).alias("hashes"))
    shared = shared.where(4 * F.size("hashes") >= 3 * F.col("size")).select("id", "size", F.col("hashes.hash").alias("hashes"))
    own = F.when(F.size("hashes") < F.col("size"), F.col("id"))
    prefix = F.slice("hashes", 1, F.floor(F.col("size") / 4).cast("int") + 1)
    return shared.select("id", "size", "hashes", _digest("hashes", own).alias("all"), _digest(prefix, own).alias("first"))


def _with_first_id(keys: DataFrame, digest: str, name: str) -> DataFrame:
    """``keys`` with the smallest id of the same size and digest; large groups are counted before they move."""
    first = keys.groupBy("size", digest).agg(F.min("id").alias(name))
    return keys.join(first, ["size", digest])


def _matched_groups(groups: DataFrame) -> DataFrame:
    """Spanning links ``a``, ``b`` between groups (sets by their first member) that may be similar.

    A set of size s whose first common shingle has r shingles from there on can only match sets of size
    up to (7 r - 3 s) / 3, its reach. Linking every group to the smaller group of the farthest reach
    connects all groups that reach each other.
    """
    size, alone = F.col("size"), F.col("size") - F.size("hashes")
    prefix = F.slice("hashes", 1, F.greatest(F.floor(size / 4).cast("int") + 1 - alone, F.lit(0)))
    postings = groups.select("id", "size", alone.alias("alone"), F.posexplode(prefix).alias("at", "hash"))
    reach = F.floor((7 * (size - F.col("alone") - F.col("at")) - 3 * size) / 3)
    earlier = Window.partitionBy("hash").orderBy("size", "id").rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct(reach.alias("reach"), F.col("id").alias("id"))).over(earlier)
    linked = postings.withColumn("best", best).where(F.col("best.reach") >= size)
    return linked.select(F.col("id").alias("a"), F.col("best.id").alias("b")).distinct()


def similar_links(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect exactly those documents that chains of similar pairs connect.

    Each document reached is compared with all those not yet reached, so a dense cluster is settled after
    few comparisons.
    """
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum([len(s) for s in sets])
    parts = np.split(codes, ends[:-1])
    marked = np.zeros(codes.max() + 1, bool)
    links, waiting, left = [], [], np.arange(len(ids))
    flat, starts = codes, np.concatenate([[0], ends[:-1]])
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
            flat = flat[len(parts[waiting[0]]) :]
            starts = starts[1:] - len(parts[waiting[0]])
            continue
        x = waiting.pop()
        marked[parts[x]] = True
        near = similar(np.add.reduceat(marked[flat], starts, dtype=np.int64), sizes[x], sizes[left])
        marked[parts[x]] = False
        if near.any():
            links += [(int(ids[x]), int(ids[y])) for y in left[near]]
            waiting += left[near].tolist()
            left = left[~near]
            flat = np.concatenate([parts[y] for y in left]) if len(left) else flat[:0]
            starts = np.concatenate([[0], np.cumsum([len(parts[y]) for y in left])[:-1]]).astype(np.int64) if len(left) else starts[:0]
    return links


def _verified_links(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Links between similar ``members`` (id, cluster, shingles) of each cluster, by their ``sets``."""
    totals = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("shingles").alias("total")).where("n > 1")
    dealt = members.join(totals, "cluster").withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1))
    dealt = dealt.select("id", "cluster", "block", F.explode(others).alias("other"))
    dealt = dealt.select("id", "cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        links = similar_links(block["id"].to_numpy(), block["size"].to_numpy(np.int64), list(block["hashes"]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    dealt = checked_broadcast(staged(dealt, "blocks"))
    compared = sets.select("id", "size", "hashes").join(dealt, "id").groupBy("cluster", "i", "j")
    return compared.applyInPandas(compare, "a bigint, b bigint")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` (smallest id reachable by similar pairs) of every document.

    Documents are similar when the Jaccard similarity of their shingle sets is at least 0.75. Texts that
    are null, empty or without words have an empty set and only themselves. Rows that share an id are one
    document with the smallest of their texts; rows without an id have no component.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    known = _one_row_per_id(rows.where("id is not null"))
    sets = staged(_shared_sets(known), "shared_sets")
    # Equal sets are represented by the smallest id, and so are the sets of a size that begin alike.
    keys = sets.select("id", "size", F.size("hashes").alias("shingles"), "all", "first")
    keys = staged(_with_first_id(_with_first_id(keys, "all", "unit"), "first", "group"), "set_groups")
    groups = sets.join(checked_broadcast(keys.where("id = group").select("id")), "id", "left_semi")
    clusters = connected_components(_matched_groups(groups)).select(F.col("node").alias("group"), F.col("component").alias("cluster"))
    members = keys.where("id = unit").join(clusters, "group", "left").select("id", "shingles", F.coalesce("cluster", "group").alias("cluster"))
    copies = keys.where("id <> unit").select(F.col("id").alias("a"), F.col("unit").alias("b"))
    components = connected_components(_verified_links(sets, members).unionByName(copies)).withColumnRenamed("node", "id")
    sizes = _shingled(known).join(components, "id", "left")
    result = sizes.select("id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
    nameless = _shingled(rows.where("id is null"))
    return result.unionByName(nameless.select("id", F.col("size").cast("long").alias("n_shingles"), F.col("id").alias("component")))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each component, and one row of each id; rows without an id stay."""
    found = near_duplicate_components(docs, id_col, text_col)
    others = staged(found.where("id <> component").select(F.col("id").alias("other")), "near_duplicates")
    key = F.col(f"`{id_col}`")
    kept = docs.join(checked_broadcast(others), key == F.col("other"), "left_anti")
    repeated = staged(docs.where(key.isNotNull()).groupBy(key.alias("again")).count().where("count > 1").select("again"), "repeated_ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(checked_broadcast(repeated), key == F.col("again"), "left_anti")
    return once.unionByName(kept.join(checked_broadcast(repeated), key == F.col("again"), "left_semi").dropDuplicates([id_col]))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    found = near_duplicate_components(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
