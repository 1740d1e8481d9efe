"""Repeated rows and ids, null shards and clashing column names. All rows are made up here."""

from collections import Counter

from pyspark.sql import functions as F
from aquaflux.llm.exact_search import exact_top_k
from aquaflux.llm.language_id import language_dictionaries, predict_languages
from aquaflux.llm.line_dedup import remove_repeated_lines
from aquaflux.llm.mixing import mix_sources
from aquaflux.llm.resharding import reshard
from tests.llm.test_operators import prose

CLASHING = "removed int, uses int, row int, own int, at int, use int, _id int, _source int, _block int, n int, old int, bucket int"


def clashing(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string").select(
        "*", *[F.lit(i).alias(c.split()[0]) for i, c in enumerate(CLASHING.split(", "))])


def test_columns_may_have_any_name(spark):
    df = clashing(spark, [(i, f"{prose(i, 9)}\nthe same line in all of them", f"s{i % 2}") for i in range(20)])
    cut = remove_repeated_lines(df)
    assert cut.columns == [*df.columns, "lines_removed"] and {r.lines_removed for r in cut.collect()} == {0, 1}
    mixed = mix_sources(df)
    assert mixed.columns == [*df.columns, "epoch", "position"] and mixed.select("doc_id").distinct().count() == 20
    assert {r._source for r in mixed.collect()} == {7}


def test_rows_without_an_old_shard_are_placed(spark):
    df = clashing(spark, [(i, "text " * (i % 7), None) for i in range(50)])
    placed = reshard(df, F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 3), 3).collect()
    assert Counter(r.doc_id for r in placed) == Counter(range(50)) and {r.shard for r in placed} == {0, 1, 2}


def test_language_with_few_texts_in_many_rows_is_learned(spark):
    rows = [(i, prose(i % 3, 60), "few") for i in range(3000)] + [(i, prose(i, 60)[::-1], "many") for i in range(4000, 4400)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert set(language_dictionaries(df, documents=16)) == {"few", "many"}


def test_long_text_is_told_apart(spark):
    learned = spark.createDataFrame([(i, prose(i, 60), "a") for i in range(9)] + [(i, prose(i, 60)[::-1], "b") for i in range(9)],
                                    "doc_id bigint, text string, lang string")
    # nearly half of each language
    text = prose(50, 2000) + " " + prose(51, 1900)[::-1]
    got = predict_languages(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), learned, min_margin=0.5).first()
    assert got.lang in "ab" and not got.accepted and 0 <= got.score < 0.5


def test_repeated_query_row_gets_all_its_ranks(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)] + [(0, [0.0, 1.0])]
    got = exact_top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.expr("vec_id = 0"), k=3).collect()
    assert sorted((r.rank, r.vec_id) for r in got) == [(1, 1), (2, 2), (3, 3)]
