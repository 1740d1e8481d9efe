"""Best-fit packing of tokenized documents into training sequences.

Pieces are packed longest first, each into the sequence with the smallest gap
that still holds it. Pieces of one length are interchangeable, and so are
sequences with one gap; both are therefore kept sorted and run-length encoded,
as counts by size. One round places all pieces of one length at once: they
sweep the gaps upwards from the first that fits, a piece's rank among its
length decides which gap it gets, and the gaps are updated before the next
round. The counts are bounded by the sequence length, whatever the number of
documents; ranks and placements are computed where the pieces are.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from aquaflux.llm.staging import Staging

CAPACITY = 2048
_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
_RANK_BITS = 44


def _for_words(tokenizer: Tokenizer) -> Tokenizer:
    """A copy that no longer looks for white space to replace, as single words have none."""
    model = json.loads(tokenizer.to_str())
    steps = (model["normalizer"] or {}).get("normalizers", [])
    steps[:] = [s for s in steps if not (s["type"] == "Replace" and s["pattern"] == {"Regex": r"\s+"})]
    return Tokenizer.from_str(json.dumps(model))


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    For tokenizers that drop white space and never merge across it: each
    word's ids are computed once and remembered. When the remembered words
    take about ``memory`` bytes, they are set aside, and only those that come
    up again while the next ones gather are kept.
    """

    def __init__(self, tokenizer: Tokenizer, memory: int = 128 << 20):
        self._tokenizer, self._memory = tokenizer, memory
        self._known, self._aside, self._held = {}, {}, 0
        self._word_tokenizer = _for_words(tokenizer)

    @staticmethod
    def _encode(tokenizer: Tokenizer, text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        # Python splits at these four controls; the tokenizer does not count them as white space
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self._encode(self._tokenizer, text)
        words, known = text.split(), self._known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            for w in set(words).difference(known):
                known[w] = ids = self._aside.get(w) or self._encode(self._word_tokenizer, w)
                self._held += 200 + len(w) + len(ids)
        if self._held > self._memory:
            self._known, self._aside, self._held = {}, known, 0
        return b"".join([known[w] for w in words])


_ENCODERS: dict[int, WordEncoder] = {}


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and cut those longer than ``capacity``.

    Each document's ids are followed by ``end_id``. Returns ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, the ids
    as little-endian bytes in ``ids`` (else null). Null text counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())
    end, step = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(model.value.encode())
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = WordEncoder(Tokenizer.from_str(model.value))
        encode = _ENCODERS[key]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                for i in range(0, len(ids), step):
                    part = ids[i:i + step]
                    rows.append((doc_id, i // step, i // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, _PIECE)


def best_fit_rounds(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of every length, longest first.

    Returns runs as rows (length, first rank, first sequence, pieces a
    sequence, offset of the first piece in it), sorted by length and rank.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, n = 0, counts[length]

        def fill(gap: int, first: int, available: int) -> int:
            """Put the next pieces into sequences that share a gap; return how many of them were used."""
            nonlocal rank
            each = gap // length
            full = min(available, (n - rank) // each)
            if full:
                runs.append((length, rank, first, each, capacity - gap))
                gaps.setdefault(gap - each * length, []).append((first, full))
                rank += full * each
            if full < available and rank < n:
                runs.append((length, rank, first + full, n - rank, capacity - gap))
                gaps.setdefault(gap - (n - rank) * length, []).append((first + full, 1))
                rank, full = n, full + 1
            return full

        for gap in sorted(g for g in gaps if g >= length):
            while gaps[gap] and rank < n:
                first, available = gaps[gap].pop()
                used = fill(gap, first, available)
                if used < available:
                    gaps[gap].append((first + used, available - used))
            if not gaps[gap]:
                del gaps[gap]
            if rank == n:
                break
        if rank < n:
            opened += fill(capacity, opened, -(-(n - rank) // (capacity // length)))
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, rows_per_bucket: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a staged table of pieces.

    Lengths run from 1 to ``capacity``. Sequences are filled without holes
    from offset 0. An empty table stays empty.
    """
    by_length = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # a length that many pieces share is ranked in several buckets, each from where the one before it ends
    buckets = 1 + sum(by_length.values()) // rows_per_bucket
    spread = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy("length", "bucket").count()
    bases = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    place = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = (spread.withColumn("place", place).join(bases, ["length", "bucket"])
              .withColumn("rank", F.col("base") + F.col("place") - 1))
    runs = pieces.sparkSession.sparkContext.broadcast(best_fit_rounds(by_length, capacity))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table, n, r = runs.value, length.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = np.searchsorted((table[:, 0] << _RANK_BITS) + table[:, 1], (n << _RANK_BITS) + r, side="right") - 1
        run = table[at]
        nth = r - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3], "offset": run[:, 4] + nth % run[:, 3] * n})

    return (ranked.withColumn("at", placed("length", "rank"))
            .select(*pieces.columns, "at.sequence_id", "at.offset"))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                   with_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them into as few sequences as best fit needs; one row per piece."""
    pieces = token_pieces(documents, tokenizer_file, capacity, with_ids=with_ids)
    return pack(Staging(documents.sparkSession).write(pieces, "pieces"), capacity)
