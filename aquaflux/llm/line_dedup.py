"""Removal of repeated and nearly repeated lines across documents, in SQL functions.

Lines are equal if they differ only in case, white space and punctuation at the
end of words. Lines that share one of a few keys are compared, and an edit
similarity of 90%, with all digits and signs, links them. A key stands for much
of a line, so that lines which merely quote the same phrase seldom meet: it joins
two pairs of neighbouring words, one from either end of the order of their hashes. Lines of
few words have keys of all words but one and of any two quarters, very short ones
of all letters but one. Of each connected group of lines the first occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aquaflux.llm.components import connected_components
from aquaflux.llm.staging import Staging

#: Pairs of neighbouring words taken from the low and from the high end of their order; any two of them make a key.
LOW, HIGH = 4, 3
#: Lines of up to so many words also have keys of nearly all their words.
FEW_WORDS = 16
#: Lines up to this length are compared where they meet; the texts of longer ones are fetched for likely pairs only.
SHORT = 80
#: Lists of lines or documents up to this length are sent to every task; longer ones are joined by a shuffle.
BROADCAST_MAX_ROWS = 1_000_000
#: A hash of each pair of neighbouring words. Those of short words, which many lines have, are drawn to the middle of the order.
_RUNS = """sort_array(array_distinct(transform(slice(words, 1, greatest(size(words) - 1, 0)), (w, i) -> shiftright(
    xxhash64(w, words[i + 1]), greatest(14 - octet_length(w) - octet_length(words[i + 1]), 0)))))"""
_QUARTERS = ", ".join(
    f"xxhash64({i}, {j}, size(words), " + ", ".join(
        f"concat_ws(' ', slice(words, size(words) * {q} div 4 + 1, size(words) * {q + 1} div 4 - size(words) * {q} div 4))"
        for q in (i, j)) + ")" for i in range(4) for j in range(i + 1, 4))
_KEYS = f"""array_distinct(concat(
    if(size(words) >= 12, flatten(transform(slice(runs, 1, {LOW}), low -> transform(
        slice(runs, greatest(size(runs) - {HIGH - 1}, 1), {HIGH}), high -> xxhash64(low, high)))), array()),
    if(size(words) <= {FEW_WORDS}, array(xxhash64(concat_ws(' ', words))), array()),
    if(size(words) BETWEEN 2 AND {FEW_WORDS} AND length >= 20, transform(words, (w, i) ->
        xxhash64(concat_ws(' ', slice(words, 1, i), slice(words, i + 2, {FEW_WORDS})))), array()),
    if(size(words) BETWEEN 8 AND {FEW_WORDS}, array({_QUARTERS}), array()),
    if(length <= 21, transform(sequence(0, length), i -> xxhash64(concat(left(norm, i), substr(norm, i + 2)))), array())))"""


def normalised(line: Column) -> Column:
    """A line in lower case with single spaces, without punctuation at the end of words."""
    marks = r"[\p{Po}&&[^*/%&#@\\]]"
    # looking back only behind a mark, and leaving single spaces alone, spares a step for every letter and word
    bare = F.regexp_replace(F.lower(line), rf"{marks}(?<!{marks}{{2}}){marks}*+(?=[\s\p{{Z}}]|$)", "")
    return F.trim(F.regexp_replace(bare, r"[\s\p{Z}&&[^ ]][\s\p{Z}]*+| [\s\p{Z}]++", " "))


def line_hashes(documents: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``pos``, ``line`` (a 64-bit hash of the normalised line), ``keys`` and ``sketch`` of lines with words.

    The sketch has the length of a line, and that of a short one its text, too.
    Lines too short for a similar one that is not equal have no keys.
    """
    lines = documents.select(F.col("doc_id").cast("bigint"), F.posexplode(F.split("text", "\n")).alias("pos", "raw"))
    split = lines.where(F.col("raw").rlike(r"[\p{L}\p{N}]")).select("doc_id", "pos", normalised(F.col("raw")).alias("norm"))
    words = split.select("*", F.length("norm").alias("length"), F.split("norm", r"[^\p{L}\p{M}\p{N}]+").alias("words"))
    hashed = words.select("*", F.expr(_RUNS).alias("runs"))
    sketch = F.struct("length", F.when(F.col("length") <= SHORT, F.col("norm")).alias("text"))
    keys = F.when(F.col("length") * (100 - percent) >= 100, F.expr(_KEYS))
    return hashed.select("doc_id", "pos", F.xxhash64("norm").alias("line"), keys.alias("keys"), sketch.alias("sketch"))


def _similar(x: str, y: str, percent: int) -> str:
    """Whether two texts have the edit similarity. Most similar ones differ little, which a narrow search shows sooner."""
    allowed = f"greatest(length({x}), length({y})) * {100 - percent}"
    return (f"(levenshtein({x}, {y}, cast(floor({allowed} / 800) AS int)) >= 0 OR "
            f"levenshtein({x}, {y}, cast(floor({allowed} / 100) AS int)) >= 0)")


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the lengths of two lines allow the similarity; of two short lines, whether they have it."""
    return F.expr(f"least({a}.length, {b}.length) * 100L >= greatest({a}.length, {b}.length) * {percent}L AND "
                  f"({a}.text IS NULL OR {b}.text IS NULL OR {_similar(f'{a}.text', f'{b}.text', percent)})")


def _confirm(pairs: DataFrame, first: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of lines whose texts are similar enough. ``pairs`` is a staged table."""
    small = pairs.count() <= BROADCAST_MAX_ROWS
    local = F.broadcast if small else (lambda df: df)
    wanted = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
    places = first.join(local(wanted), "line").groupBy("at.doc_id").agg(F.collect_set("at.pos").alias("places"))
    # each text is split once, however many of its lines are wanted
    split = documents.select("doc_id", "text").join(local(places), "doc_id").select("places", F.posexplode(F.split("text", "\n")).alias("pos", "raw"))
    texts = (split.where(F.array_contains("places", F.col("pos"))).select(normalised(F.col("raw")).alias("norm"))
             .select(F.xxhash64("norm").alias("line"), "norm").dropDuplicates(["line"]))
    both = (pairs.join(texts.select(F.col("line").alias("a"), F.col("norm").alias("x")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("norm").alias("y")), "b"))
    return both.where(_similar("x", "y", percent)).select("a", "b")


def _linked_lines(first: DataFrame, documents: DataFrame, percent: int, staging: Staging) -> DataFrame:
    """``node`` and ``root`` of lines that are connected with another one."""
    inside = Window.partitionBy("key")
    meetings = staging.write(
        first.select(F.explode("keys").alias("key"), "line").withColumn("head", F.min("line").over(inside))
        .withColumn("last", F.max("line").over(inside)).where("head <> last").drop("last"), "meetings")
    sketches = first.select("line", "sketch")
    # first every line against the smallest one that it shares a key with
    met = meetings.where("line <> head").select(F.col("line").alias("a"), F.col("head").alias("b")).distinct()
    heads = staging.write(
        met.join(sketches.select(F.col("line").alias("a"), F.col("sketch").alias("x")), "a")
        .join(sketches.select(F.col("line").alias("b"), F.col("sketch").alias("y")), "b")
        .where(_may_be_similar("x", "y", percent)).select("a", "b"), "pairs")
    links = staging.write(_confirm(heads, first, documents, percent), "links")
    roots = connected_components(links, staging)
    # then lines that share a key but are still apart against each other
    rooted = meetings.join(roots, meetings["line"] == roots["node"], "left").select("key", "line", F.coalesce("root", "line").alias("root"))
    apart = (rooted.withColumn("low", F.min("root").over(inside)).withColumn("high", F.max("root").over(inside))
             .where("low <> high").drop("low", "high"))
    placed = staging.write(apart.join(sketches, "line"), "placed")
    a, b = placed.alias("a"), placed.alias("b")
    rest = staging.write(
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.line") < F.col("b.line"))
               & (F.col("a.root") != F.col("b.root")) & _may_be_similar("a.sketch", "b.sketch", percent))
        .select(F.col("b.line").alias("a"), F.col("a.line").alias("b")).distinct().join(heads, ["a", "b"], "left_anti"),
        "pairs")
    staging.clear(meetings, heads, placed)
    joined = staging.write(links.union(_confirm(rest, first, documents, percent)), "links")
    staging.clear(rest, links)
    return connected_components(joined, staging)


def remove_repeated_lines(documents: DataFrame, percent: int = 90) -> DataFrame:
    """Keep the first occurrence of every group of equal or similar lines, over all documents.

    Returns ``documents`` (``doc_id``, ``text`` and any others) with the other
    occurrences cut from ``text``, and ``lines_removed`` added (replacing a column
    of that name). Occurrences are ordered by doc_id and place. Lines without
    letters or digits stay, as do null texts; a text that loses every line
    becomes empty. Rows that repeat a doc_id lose the same lines. Where doc_id is
    null, the text stays.
    """
    staging = Staging(documents.sparkSession)
    lines = staging.write(line_hashes(documents.where("doc_id IS NOT NULL"), percent), "lines")
    first = staging.write(lines.groupBy("line").agg(
        F.min(F.struct("doc_id", "pos")).alias("at"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch"),
        F.count(F.lit(1)).alias("n")), "lines")
    roots = _linked_lines(first, documents, percent, staging)
    grouped = first.join(roots, first["line"] == roots["node"], "left").select(
        "line", "at", "n", F.coalesce("root", "line").alias("root"))
    groups = grouped.groupBy("root").agg(F.min("at").alias("stays"), F.sum("n").alias("total")).where("total > 1")
    repeated = grouped.join(groups, "root").select("line", "stays")
    removed = staging.write(
        lines.join(repeated, "line").where(F.struct("doc_id", "pos") != F.col("stays"))
        .groupBy("doc_id").agg(F.collect_set("pos").alias("removed")), "removed")
    staging.clear(lines, first)
    few = removed.count() <= BROADCAST_MAX_ROWS
    kept = F.expr("array_join(filter(split(text, '\\n'), (line, i) -> NOT array_contains(removed, i)), '\\n')")
    columns = [c for c in documents.columns if c.lower() != "lines_removed"]
    found = removed.select(F.col("doc_id").alias("_id"), "removed")
    left = F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept)
    # whole rows travel as one column, so that no name of theirs meets one of this function's
    rows = documents.select(F.struct(*columns).alias("row"), F.col("doc_id").alias("own"), "text")
    return (rows.join(F.broadcast(found) if few else found, F.col("own") == F.col("_id"), "left")
            .select(*[left.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in columns],
                    F.coalesce(F.size("removed"), F.lit(0)).alias("lines_removed")))
