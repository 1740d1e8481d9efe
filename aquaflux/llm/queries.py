"""The corpus operators applied to whole tables of a folder, each with a compact result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflux.llm.approximate_search import nearest_neighbours
from aquaflux.llm.chat import format_conversations, loss_text, parse_formatted
from aquaflux.llm.collocations import mine_collocations
from aquaflux.llm.exact_search import exact_top_k
from aquaflux.llm.language_id import predict_languages
from aquaflux.llm.line_dedup import remove_repeated_lines
from aquaflux.llm.mixing import mix_sources
from aquaflux.llm.near_duplicates import near_duplicate_groups
from aquaflux.llm.packing import pack_documents
from aquaflux.llm.repeated_passages import remove_repeated_passages
from aquaflux.llm.resharding import SIZE, reshard
from aquaflux.llm.warc import archive_pages, read_archives
from aquaflux.llm.whitening import whiten

SHARDS = 8


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    documents = _table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labelled = documents.where(F.coalesce(~held_out, F.lit(True)))
    found = predict_languages(documents, labelled)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicate_groups(_table(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Documents moved from the files they are stored in to eight shards of equal size."""
    documents = _table(spark, tables, "documents")
    path = F.col("_metadata.file_path")
    files = sorted(r[0] for r in documents.select(path).distinct().collect())
    number = F.create_map(*[F.lit(x) for i, name in enumerate(files) for x in (name, i)]) if files else F.lit(None)
    placed = reshard(documents, number[path], SHARDS)
    return placed.select(
        "doc_id", F.expr(SIZE).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as read back from the archives that it was written to."""
    files = archive_pages(spark, _table(spark, tables, "pages"))
    return read_archives(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def highest_products(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector."""
    return exact_top_k(_table(spark, tables, "embeddings"), F.expr("vec_id % 50 = 0"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables, "documents"), tokenizer_file()).drop("ids")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """About the five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(_table(spark, tables, "embeddings"), F.expr("vec_id % 50 = 0"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of its turns and loss text as read back from the formatted text."""
    made = format_conversations(conversations).withColumns(
        {"parsed": parse_formatted(F.col("formatted")), "learned": loss_text(F.col("segments"))})
    turns = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("parsed").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "valid")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the repeated lines of the whole table cut out."""
    found = remove_repeated_lines(_table(spark, tables, "documents"))
    return found.select("doc_id", "text", "lines_removed")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents and epochs of a mixture in which small sources are repeated up to 1.5 times."""
    return mix_sources(_table(spark, tables, "documents")).select("doc_id", "source", "epoch", "position")


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector on the 32 strongest directions of the table, each scaled to variance one."""
    return whiten(_table(spark, tables, "embeddings"))


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages of 20 words or more that occur earlier."""
    found = remove_repeated_passages(_table(spark, tables, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "spans")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words of every language."""
    return mine_collocations(_table(spark, tables, "documents"))
