"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures.

A document is its set of distinct five-word shingles. Its signature holds 50
MinHash values cut to 16 bits. Two signatures that differ in at most 19 values
agree, in at least one of ten chunks of five values, on all values but one; so
each chunk is indexed five times, each time leaving one value out, and every
such pair meets under a common key. Pairs of similarity 0.75 differ in 12.5
values on average, and 99.995% of them meet. Candidates are confirmed on the
full shingle sets.

Equal sets are collapsed first, and a key that many documents share is linked
through one of them; only documents that this leaves apart are compared with
each other. The number of pairs thus follows the number of documents, not the
square of a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquaflux.llm.components import connected_components
from aquaflux.llm.shingles import in_groups, mix, shingle_sets
from aquaflux.llm.staging import Staging

VALUES, CHUNK = 50, 5
#: Lists of documents up to this length are sent to every task; longer ones are joined by a shuffle.
BROADCAST_MAX_ROWS = 2_000_000
_FACTORS = np.random.default_rng(50).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BITS = 1024
_BIT_FACTORS = np.random.default_rng(51).integers(1, 2**63, BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS = [f"w{i}" for i in range(BITS // 64)]
_SIGNED = "doc_id bigint, n_shingles bigint, node bigint, signature array<smallint>"


def _nodes(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit fingerprint of each set."""
    totals = [(s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s ^ np.uint64(77))), len(s)) for s in sets]
    a, b, n = (np.array(x, dtype=np.uint64) for x in zip(*totals))
    return mix(mix(mix(a) + b) + n).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), [t or b"" for t in batch.column(1).to_pylist()]
        done = 0
        for group in in_groups(texts):
            sets = shingle_sets(group)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), VALUES), np.uint16)
            nodes = np.zeros(len(sets), np.int64)
            if len(full):
                some = [sets[i] for i in full]
                nodes[full] = _nodes(some)
                flat, starts = np.concatenate(some), np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                for j in range(VALUES):
                    least = np.minimum.reduceat(flat * _FACTORS[j], starts)
                    signature[full, j] = mix(least) >> np.uint64(48)
            values = pa.ListArray.from_arrays(np.arange(0, signature.size + 1, VALUES, dtype=np.int32),
                                              signature.ravel().view(np.int16))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(done, len(group)), pa.array(sizes, pa.int64()), pa.array(nodes, mask=sizes == 0), values],
                names=["doc_id", "n_shingles", "node", "signature"])
            done += len(group)


def _keys() -> Column:
    """One key for each chunk of the signature and each value of it left out."""
    keys = []
    for start in range(0, VALUES, CHUNK):
        for out in range(CHUNK):
            kept = [F.col("signature")[start + i] for i in range(CHUNK) if i != out]
            keys.append(F.xxhash64(F.lit(start + out), *kept))
    return F.array(*keys)


def _texts(nodes: DataFrame, signed: DataFrame, documents: DataFrame) -> DataFrame:
    """``node`` and the text of one document that has this set."""
    few = nodes.count() <= BROADCAST_MAX_ROWS
    local = F.broadcast if few else (lambda df: df)
    chosen = signed.join(local(nodes), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    return (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
            .where("text IS NOT NULL").join(local(chosen), "doc_id").select("node", "text"))


def _confirm(pairs: DataFrame, signed: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose full sets are similar enough. ``pairs`` is a staged table."""

    def side(name: str) -> DataFrame:
        own = pairs.select(F.col(name).alias("node")).distinct()
        return _texts(own, signed, documents).select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, x, y = (batch.column(i).to_pylist() for i in range(4))
            # where a doc_id is repeated, another text than the node's may have come along
            texts = dict(zip(zip(a + b, map(hash, x + y)), x + y))
            sets = {}
            for (key, text) in texts.items():
                own = shingle_sets([text])[0]
                sets[key] = own if len(own) and _nodes([own])[0] == key[0] else own[:0]
            keep = []
            for one, other in ((sets[i, hash(t)], sets[j, hash(u)]) for i, j, t, u in zip(a, b, x, y)):
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(bool(common and 100 * common >= percent * (len(one) + len(other) - common)))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(similar, "a bigint, b bigint").distinct()


def _apart(meetings: DataFrame, roots: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``root`` of keys at which different components meet."""
    placed = meetings.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    keys = placed.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y")
    return placed.join(keys.select("key"), "key", "left_semi")


def _bits(nodes: DataFrame, signed: DataFrame, documents: DataFrame) -> DataFrame:
    """``node``, its set's size ``n`` and one bit of each of 1,024 MinHash values."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, done = batch.column(1).to_pylist(), 0
            for group in in_groups(texts):
                ids = batch.column(0).slice(done, len(group)).to_numpy(zero_copy_only=False)
                done += len(group)
                full = [(i, s) for i, s in zip(ids, shingle_sets(group)) if len(s)]
                if not full:
                    continue
                nodes, sets = np.array([i for i, _ in full]), [s for _, s in full]
                sizes = np.array([len(s) for s in sets])
                flat, starts = np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes)[:-1]))
                bits = np.stack([mix(np.minimum.reduceat(flat * f, starts)) & np.uint64(1) for f in _BIT_FACTORS], axis=1)
                words = np.packbits(bits.astype(np.uint8), axis=1).view(np.int64)
                columns = [pa.array(nodes), pa.array(sizes, pa.int64()), *(pa.array(np.ascontiguousarray(w)) for w in words.T)]
                # where a doc_id is repeated, another text than the node's may have come along
                own = pa.array(_nodes(sets) == nodes)
                yield pa.RecordBatch.from_arrays(columns, names=["node", "n", *_WORDS]).filter(own)

    schema = "node bigint, n bigint, " + ", ".join(f"{w} bigint" for w in _WORDS)
    return _texts(nodes, signed, documents).mapInArrow(sign, schema).dropDuplicates(["node"])


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and long signatures of two sets allow the similarity.

    A bit differs with half the probability that a value does; the limit is 4
    standard deviations above the mean at the least similarity.
    """
    p = (100 - percent) / 200
    most = BITS * p + 4 * (BITS * p * (1 - p)) ** 0.5
    different = " + ".join(f"bit_count({a}.{w} ^ {b}.{w})" for w in _WORDS)
    return F.expr(f"{a}.n * 100 >= {b}.n * {percent} AND {b}.n * 100 >= {a}.n * {percent} AND {different} <= {int(most)}")


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``documents`` (``doc_id``, ``text``; other
    columns are ignored): ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id reachable over similar pairs) and ``kept`` (true for the
    document whose id that is). Null, empty and blank texts have no shingles and
    are linked with nothing. Rows that repeat a doc_id are grouped by their own
    texts. A null doc_id is a component's id only where no other document shares the set,
    and its row is linked through equal sets alone.
    """
    staging = Staging(documents.sparkSession)
    signed = staging.write(
        documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
        .mapInArrow(_sign, _SIGNED), "signatures")
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(F.first("signature").alias("signature"))
    keyed = nodes.select("node", F.explode(_keys()).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    # the keys that at least two different sets have
    meetings = staging.write(keyed.join(shared, "key"), "meetings")
    # Copies with edits of their own resemble the text they come from more than each other. That text meets the
    # most sets, so each set is first compared with the most met of those that it shares keys with.
    met = meetings.groupBy("node").agg(F.sum("members").alias("met"))
    heads = meetings.join(met, "node").groupBy("key").agg(F.max(F.struct("met", "node"))["node"].alias("head"))
    votes = meetings.join(heads, "key").where("node <> head").groupBy("node", "head").count()
    best = votes.groupBy("node").agg(F.max(F.struct("count", "head"))["head"].alias("head"))
    first = staging.write(best.select(F.col("node").alias("a"), F.col("head").alias("b")), "pairs")
    linked = staging.write(_confirm(first, signed, documents, percent), "linked")
    roots = connected_components(linked, staging)
    # then sets that share a key and are still apart are compared with each other, first by long signatures
    apart = staging.write(_apart(meetings, roots), "apart")
    own_keys = apart.groupBy("node").agg(F.collect_list("key").alias("keys"))
    bits = staging.write(_bits(apart.select("node").distinct(), signed, documents).join(own_keys, "node"), "bits")
    full = apart.join(bits, "node").withColumn("before", F.expr("filter(keys, k -> k < key)")).drop("keys")
    a, b = full.alias("a"), full.alias("b")
    # similar sets share many keys; the smallest of these alone makes the pair
    here = ~F.arrays_overlap("a.before", "b.before")
    rest = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
                  & (F.col("a.root") != F.col("b.root")) & _may_be_similar("a", "b", percent) & here)
    second = staging.write(rest.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), "pairs")
    joined = staging.write(linked.union(_confirm(second, signed, documents, percent)), "linked")
    roots = connected_components(joined, staging)
    staging.clear(meetings, apart, bits, first, second, linked, joined)
    slim = signed.select("doc_id", "n_shingles", "node")
    known = slim.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"))
    known = known.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("least").alias("component_id"))
    named = known.join(smallest, "root").select("node", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return slim.join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``documents`` with one document of each group left: the one with the smallest doc_id.

    Rows without a doc_id stay.
    """
    groups = near_duplicate_groups(documents, percent).where("doc_id IS NOT NULL")
    dropped = Staging(documents.sparkSession).write(
        groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("NOT kept").select("doc_id"), "dropped")
    few = dropped.count() <= BROADCAST_MAX_ROWS
    return documents.join(F.broadcast(dropped) if few else dropped, "doc_id", "left_anti").select(*documents.columns)
