"""Language identification by compression.

Text compresses best with a dictionary of its own language. Each language gets
a raw-content Zstandard dictionary of labelled text; a document is encoded with
every dictionary and takes the language that needs the fewest bytes. A document
whose two best languages need nearly the same number of bytes is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNDETERMINED = "und"
RESULT = "lang string, score double, accepted boolean"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """Lower-case words separated by single spaces, as UTF-8."""
    return _NOT_LETTERS.sub(" ", text.lower()).encode("utf-8", "replace")


def language_dictionaries(labelled: DataFrame, size: int = 65536, documents: int = 256) -> dict[str, bytes]:
    """A dictionary of at most ``size`` bytes per language, from labelled rows.

    ``labelled`` has ``text`` and ``lang``; rows where either is null are
    ignored. At most ``documents`` different texts per language are read, picked by
    a hash of the text, each giving an equal share from its middle.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    texts = rows.select("lang", F.xxhash64("text")).distinct()
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return {}
    # a slice of the hash range holds a few times the texts wanted, whatever the table's size
    rate = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 4.0 * documents / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    middle = F.greatest(F.lit(1), ((F.length("text") - size // 16) / 2).cast("int"))
    drawn = (rows.withColumn("place", place).where(F.col("place") < rate[F.col("lang")])
             .select("lang", "place", F.col("text").substr(middle, F.lit(size // 16)).alias("slice")).distinct())
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place", "slice"))
    slices: dict[str, list[bytes]] = {}
    for r in drawn.withColumn("n", first).where(F.col("n") <= documents).orderBy("lang", "n").collect():
        slices.setdefault(r["lang"], []).append(_letters(r["slice"]))
    out = {}
    for lang, texts in slices.items():
        share = max(300, size // len(texts))
        content = b" ".join(t[max(0, (len(t) - share) // 2):][:share] for t in texts)[:size]
        if len(content) >= 8:  # the least that Zstandard takes as a dictionary
            out[lang] = content
    return out


def identify_language(dictionaries: dict[str, bytes], min_margin: float = 0.001, level: int = 5,
                      segment: int = 1024) -> Callable[[Column], Column]:
    """A column function from text to (lang, score, accepted).

    The whole text is encoded in segments of ``segment`` bytes, so that the
    dictionaries and not the text's own repetitions decide. Where the margin is
    narrow, about ``segment`` endings of segments, evenly spread over the text,
    are encoded as well (all endings of a shorter text). ``score`` is the
    share of bytes saved over the second-best language, from 0 (a tie) to 1;
    ``accepted`` is false where it is below ``min_margin``. Null text, text
    without letters, and any text when there are no dictionaries give
    ('und', 0, false). With a single language its score is 1. Ties take the
    alphabetically first language.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders, short = _encoders(dictionaries, level), _encoders(dictionaries, 3)
        for texts in batches:
            yield pd.DataFrame([_decide(t, encoders, short, min_margin, segment) for t in texts],
                               columns=["lang", "score", "accepted"])

    return F.pandas_udf(predict, RESULT)


def _encoders(dictionaries: dict[str, bytes], level: int) -> dict[str, zstandard.ZstdCompressor]:
    out = {}
    for lang, content in sorted(dictionaries.items()):
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=level)
        out[lang] = zstandard.ZstdCompressor(level=level, dict_data=shared, write_content_size=False, write_dict_id=False)
    return out


def _rank(parts: list[bytes], encoders: dict) -> tuple[str, float]:
    """The language that needs the fewest bytes for all parts, and the share it saves over the next."""
    sizes = sorted((sum(len(e.compress(p)) for p in parts), lang) for lang, e in encoders.items())
    return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def _decide(text: str | None, encoders: dict, short: dict, min_margin: float, segment: int) -> tuple[str, float, bool]:
    if text is None or not encoders or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, False
    data = _letters(text)
    lang, score = _rank([data[i:i + segment] for i in range(0, len(data), segment)], encoders)
    if score < min_margin:
        # a few words often need the same number of whole bytes; together, many endings tell more
        step = max(1, len(data) // segment)
        lang, score = _rank([data[i:i - i % segment + segment] for i in range(0, len(data), step)], short)
    return lang, score, score >= min_margin


def predict_languages(documents: DataFrame, labelled: DataFrame, **options) -> DataFrame:
    """``doc_id`` and the predicted ``lang``, ``score`` and ``accepted`` of every document."""
    identify = identify_language(language_dictionaries(labelled), **options)
    return documents.select("doc_id", identify(F.col("text")).alias("p")).select("doc_id", "p.*")
