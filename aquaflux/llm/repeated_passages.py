"""Repeated passages: every run of words that an earlier place of the corpus already has is cut.

Each window of 20 consecutive words gets a Rabin-Karp hash. Spark groups the
windows by hash; all but a group's first are repeats, and overlapping repeats
merge into maximal intervals, which are removed from their texts.

A passage that a third of all documents share has as many windows under one
hash. Each task therefore compares its texts among themselves first, some
megabytes at a time, and sends on one window of every hash, the first; repeats
found on the spot travel as finished runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquaflux.llm.shingles import in_groups, mix, word_hashes

_BASE = np.uint64(0xD6E8FEB86659FD93)
#: Bytes of text that a task compares among themselves before it sends windows on.
GROUP_BYTES = 1 << 23
_FOUND = "window bigint, id bigint, place bigint, run int"


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash of every run of ``width`` words, from the words' own hashes."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - width + 1, np.uint64)
    for j in range(width):
        total = total * _BASE + words[j:len(words) - width + 1 + j]
    return mix(total)


def _runs(at: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of every run of neighbouring windows of one text."""
    first = np.flatnonzero(np.diff(at, prepend=-2) + 2 * np.diff(own, prepend=-1) != 1)
    return first, np.diff(np.append(first, len(at)))


def _windows(width: int):
    """Per group of texts: the first window of every hash (``run`` 0), and runs of windows found repeated.

    A place is the text's own hash, then the window's first word, in one number.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
            done = 0
            for group in in_groups(texts, GROUP_BYTES):
                order = np.lexsort((keys[done:done + len(group)], ids[done:done + len(group)])) + done
                done += len(group)
                # a row that repeats both id and text is the same document
                new = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(keys[order]) != 0))
                order = order[new]
                hashes, places = word_hashes(b" ".join(texts[i] for i in order), lower=False)
                ends = np.searchsorted(places, np.cumsum([len(texts[i]) + 1 for i in order]))
                starts = np.append(0, ends[:-1])
                of = np.repeat(np.arange(len(order)), ends - starts)
                runs = window_hashes(hashes, width)
                inside = np.flatnonzero(of[:len(runs)] == of[width - 1:]) if len(runs) else np.zeros(0, np.int64)
                runs = runs[inside].view(np.int64)
                by_hash = np.argsort(runs, kind="stable")
                first = np.zeros(len(runs), bool)
                first[by_hash] = np.diff(runs[by_hash], prepend=runs[by_hash[:1]] ^ 1) != 0
                again = inside[~first]
                heads, lengths = _runs(again, of[again])
                at = np.concatenate((inside[first], again[heads]))
                doc = of[at]
                place = (keys[order][doc].astype(np.int64) << 32) | (at - starts[doc])
                run = np.concatenate((np.zeros(first.sum(), np.int32), lengths.astype(np.int32)))
                # finished runs are not grouped by what they say: any evenly spread number does
                spread = mix((ids[order][doc] ^ place).astype(np.uint64)).view(np.int64)
                window = np.concatenate((runs[first], spread[first.sum():]))
                yield pa.RecordBatch.from_arrays([pa.array(window), pa.array(ids[order][doc]), pa.array(place), pa.array(run)],
                                                 names=["window", "id", "place", "run"])

    return find


def _cut(width: int):
    """Per text: the words left, their counts, and the intervals of words removed."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = (batch.column(1)[i].as_py() or b"").split()
                starts, runs = (np.array(batch.column(c)[i].as_py() or [], np.int64) for c in (2, 3))
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + np.maximum(runs, 1) + width - 1, -1)
                gone = np.append(np.cumsum(edge)[:-1] > 0, False).astype(np.int8)
                turn = np.diff(gone, prepend=0)
                begin, end = np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)
                kept, at = [], 0
                for b, e in zip(begin, end):
                    kept += words[at:b]
                    at = e
                kept += words[at:]
                spans = [{"start": int(b), "stop": int(e)} for b, e in zip(begin, end)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, 1), pa.array([b" ".join(kept)]).cast(pa.string()), pa.array([len(words)], pa.int64()),
                    pa.array([int(gone.sum())], pa.int64()),
                    pa.array([spans], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                    names=["doc_id", "text", "n_words", "n_removed", "spans"])

    return cut


def remove_repeated_passages(documents: DataFrame, width: int = 20) -> DataFrame:
    """Cut every word that lies in a run of ``width`` words which also starts earlier in the corpus.

    Words are maximal runs of characters other than the space and the controls
    0x09 to 0x0D, and count as written. Earlier means a smaller ``doc_id``, or
    an earlier word of the same document; windows are judged on the input, not
    on what is left. Returns one row per row of ``documents`` (``doc_id``,
    ``text``; other columns are ignored): ``doc_id``, ``text`` (the words left,
    one space between them), ``n_words``, ``n_removed`` and ``spans``, the
    removed intervals of words (``stop`` is the first word after one).

    Null and empty texts have no words. Rows that repeat both id and text are
    one document and have equal results; those that repeat only the id are told
    apart by their text. A null id counts as smaller than all others. Windows
    are compared by 64-bit hashes: among n different ones, about n^2 / 2^65
    pairs are taken for equal wrongly.
    """
    own = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    own = own.withColumns({"id": F.coalesce("doc_id", F.lit(-2 ** 63)), "key": F.hash("text")})
    found = own.where("text IS NOT NULL").select("id", "key", "text").mapInArrow(_windows(width), _FOUND)
    # rank, not row_number: what ties with the first is the same document
    rank = F.rank().over(Window.partitionBy("window").orderBy("run", "id", "place"))
    repeated = found.withColumn("rank", rank).where("run > 0 OR rank > 1")
    gone = repeated.groupBy("id", F.shiftright("place", 32).cast("int").alias("key")).agg(
        F.collect_list(F.struct(F.expr("place & 4294967295").cast("int").alias("start"), "run")).alias("gone"))
    marked = own.join(gone, ["id", "key"], "left").select("doc_id", "text", "gone.start", "gone.run")
    return marked.mapInArrow(_cut(width), "doc_id bigint, text string, n_words bigint, n_removed bigint, "
                                          "spans array<struct<start: bigint, stop: bigint>>")
