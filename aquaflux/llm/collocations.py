"""Collocations: phrases whose words occur together more often than apart, per language.

Word sequences form a weighted de Bruijn graph: its nodes are pairs of words,
and an edge between two overlapping pairs is a run of three words, weighted by
its occurrences. Only these edges are counted in the texts. Every shorter
phrase is a node, and its count is the flow that leaves the node, plus the
pieces of text that end there. Where one edge carries all of both its nodes'
flow there is no other way on: such edges join into a fixed passage, and a
phrase on it is boilerplate rather than a habit of the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquaflux.llm.components import connected_components
from aquaflux.llm.shingles import in_groups, mix, word_hashes
from aquaflux.llm.staging import Staging

#: Pieces end at these signs and at line breaks; no phrase reaches over them.
_PIECE_ENDS, _END, _SPACE = b".,;:!?\n\x0b\x0c\r", 10, 32
_PLAIN = bytes(_END if c in _PIECE_ENDS else _SPACE if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Bytes of text whose runs a task counts together before it sends them on.
GROUP_BYTES = 1 << 22


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language, line break and run of words in one text, with the run's occurrences in a group of texts."""
    for batch in batches:
        langs, texts, done = batch.column(0), batch.column(1).to_pylist(), 0
        for group in in_groups(texts, GROUP_BYTES):
            lang = langs.slice(done, len(group)).dictionary_encode()
            done += len(group)
            text = b"\n".join(group).translate(_PLAIN) + b"\n"
            hashes, starts = word_hashes(text, lower=False)
            if not len(hashes):
                continue
            data = np.frombuffer(text, np.uint8)
            ends = np.flatnonzero(data == _END)
            piece = np.append(np.searchsorted(ends, starts), [-1, -2])
            letters = (data != _END) & (data != _SPACE)
            offsets = np.append(np.cumsum(letters)[starts] - 1, letters.sum()).astype(np.int32)
            words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[letters])])
            of = lang.indices.to_numpy()[np.searchsorted(np.cumsum([len(t) + 1 for t in group]), starts, side="right")]
            key = mix(hashes + mix(of.astype(np.uint64) + np.uint64(1)))
            for j in (1, 2):
                key = mix(key + np.where(piece[j:len(hashes) + j] == piece[:-2], np.append(hashes[j:], hashes[:j]), np.uint64(j)))
            _, first, count = np.unique(key, return_index=True, return_counts=True)
            parts = [words.take(pa.array(first))]
            for j in (1, 2):
                parts.append(words.take(pa.array(first + j, mask=piece[first + j] != piece[first])))
            run = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
            run = pc.binary_join_element_wise(lang.dictionary.take(pa.array(of[first])), run, "\n")
            yield pa.RecordBatch.from_arrays([run, pa.array(count)], names=["run", "count"])


def count_phrases(documents: DataFrame, least: int) -> DataFrame:
    """``lang``, ``w1``, ``w2``, ``w3`` and ``f``: all words, and pairs and triples that occur ``least`` times.

    Every word starts one counted run of three. The last two words of a piece
    start shorter ones, with nothing in place of the words that are missing.
    """
    # spaces part the words of a run, so that a language's name is sent without any
    lang = F.translate(F.coalesce(F.col("lang").cast("string"), F.lit("und")), " ", "\1")
    text = documents.where("text IS NOT NULL").select(lang, F.col("text").cast("binary"))
    # all runs that leave a node come together, so that its flow needs no shuffle of its own
    node = F.substring_index("run", " ", 2)
    runs = text.mapInArrow(_count_runs, "run string, count bigint").repartition(node).withColumn("node", node)
    edges = runs.groupBy("node", "run").agg(F.sum("count").alias("f"))

    def phrases(*choices: tuple[Column, Column]) -> Column:
        """For every row, its count under each name whose condition holds."""
        return F.inline(F.array(*[F.when(when, F.struct(name.alias("run"), F.col("f").alias("f"))) for when, name in choices]))

    often, run = F.col("f") >= least, F.col("run")
    flows = edges.select("node", phrases((often & run.like("% % %"), run), (F.lit(True), F.col("node"))))
    flows = flows.where("run IS NOT NULL").groupBy("node", "run").agg(F.sum("f").alias("f"))
    # a word's own flow is that of all nodes that it starts
    found = flows.select(phrases((often & run.like("% %"), run), (run == F.col("node"), F.substring_index("node", " ", 1))))
    found = found.where("run IS NOT NULL").groupBy("run").agg(F.sum("f").alias("f"))
    w = F.split(F.substring_index("run", "\n", -1), " ")
    lang = F.expr("left(run, length(run) - length(substring_index(run, '\n', -1)) - 1)")
    return found.select(F.translate(lang, "\1", " ").alias("lang"), *[F.get(w, F.lit(i)).alias(f"w{i + 1}") for i in range(3)], "f")


def _score(whole: str, first: str, rest: str) -> Column:
    """floor(1,000,000 * whole^2 / (first * rest)), exactly."""
    wide = lambda c: f"CAST({c} AS decimal(16,0))"
    return F.expr(f"CAST({wide(whole)} * {wide(whole)} * CAST(1000000 AS decimal(7,0)) AS decimal(38,0)) div ({wide(first)} * {wide(rest)})")


def _passages(edges: DataFrame, staging: Staging) -> DataFrame:
    """``start`` and ``passage_words`` of edges that carry the whole flow of both their nodes.

    No node has two such edges in or out, so they form plain paths (or rings),
    and each connected component is one of them.
    """
    links = staging.write(edges.where("a = f12 AND a = f23").select(
        F.xxhash64("lang", "w1", "w2").alias("a"), F.xxhash64("lang", "w2", "w3").alias("b")), "fixed")
    roots = connected_components(links, staging)
    path = F.coalesce("root", "a").alias("path")
    placed = links.join(roots.withColumnRenamed("node", "a"), "a", "left").select("a", path)
    sizes = placed.groupBy("path").agg((F.count(F.lit(1)) + 2).alias("passage_words"))
    return placed.join(sizes, "path").select(F.col("a").alias("start"), "passage_words")


def mine_collocations(documents: DataFrame, least: int = 10, most: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``most`` strongest phrases of two and three words of every language.

    ``documents`` has ``text`` and ``lang`` (null: ``und``); other columns are
    ignored. Texts are lower-cased (A to Z), cut into pieces at punctuation and
    line breaks, and those into words at spaces and tabs. Counts are occurrences
    in all pieces, overlapping ones included. Phrases that occur ``least`` times
    or more are candidates. Cutting one in two gives the score
    floor(1,000,000 * a * a / (l * r)) of its own count and its parts'; the
    weakest cut counts, the first of equal ones. A pair of words goes if a
    longer candidate around it has ``covered_percent`` of its occurrences.

    Returns ``lang``, ``rank`` (from 1, by score, count, then the phrase in byte
    order), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language),
    ``score`` and ``passage_words``: the length of the fixed passage that a
    phrase of three words is part of, its own length where there is none.
    Null and empty texts add nothing; equal rows count each.
    """
    staging = Staging(documents.sparkSession)
    phrases = staging.write(count_phrases(documents, least), "phrases")
    words = phrases.where("w2 IS NULL")
    nodes = phrases.where("w2 IS NOT NULL AND w3 IS NULL").select("lang", "w1", "w2", F.col("f").alias("a"))
    often = phrases.where("w3 IS NOT NULL").withColumnRenamed("f", "a")
    pair = lambda first, second, name: nodes.select("lang", F.col("w1").alias(first), F.col("w2").alias(second), F.col("a").alias(name))
    # a phrase's parts occur at least as often as the phrase, so every lookup finds its row
    triples = staging.write(often.join(pair("w1", "w2", "f12"), ["lang", "w1", "w2"]).join(pair("w2", "w3", "f23"), ["lang", "w2", "w3"]), "triples")
    around = triples.select("lang", "w1", "w2", "a", "f12").union(triples.select("lang", "w2", "w3", "a", "f23"))
    covered = around.where(F.col("a") * 100 >= F.col("f12") * covered_percent).select("lang", "w1", "w2").distinct()
    single = lambda at, name: words.select("lang", F.col("w1").alias(at), F.col("f").alias(name))
    pairs = nodes.join(covered, ["lang", "w1", "w2"], "left_anti").join(single("w1", "f1"), ["lang", "w1"]).join(single("w2", "f2"), ["lang", "w2"])
    pairs = pairs.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"),
                         _score("a", "f1", "f2").alias("score"), F.lit(2).cast("bigint").alias("passage_words"))
    longer = triples.join(single("w1", "f1"), ["lang", "w1"]).join(single("w3", "f3"), ["lang", "w3"])
    longer = longer.withColumns({"start": F.when(F.expr("a = f12 AND a = f23"), F.xxhash64("lang", "w1", "w2")),
                                 "early": _score("a", "f1", "f23"), "late": _score("a", "f12", "f3")})
    longer = longer.join(_passages(triples, staging), "start", "left")
    first = F.col("early") <= F.col("late")
    longer = longer.select("lang", F.concat_ws(" ", "w1", "w2", "w3"), "a", F.when(first, F.col("f1")).otherwise(F.col("f12")),
                           F.when(first, F.col("f23")).otherwise(F.col("f3")), F.least("early", "late"),
                           F.coalesce("passage_words", F.lit(3).cast("bigint")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = pairs.union(longer).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score", "passage_words")
