"""The corpus operators applied to stored tables: jobs of (spark, data_dir).

``data_dir`` holds ``documents``, ``labels`` and ``embeddings`` as
``<name>.parquet``.  Every job covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.llm import personal_data, secret_scan
from ledgerstream.llm.collocations import collocations
from ledgerstream.llm.columns import span_text
from ledgerstream.llm.conversation_tree import conversation_tree, ordered_turns, with_shared_openings
from ledgerstream.llm.mixing import mix_sources
from ledgerstream.llm.near_duplicates import near_duplicate_groups
from ledgerstream.llm.nearest_vectors import largest_inner_products
from ledgerstream.llm.page_text import extract_text
from ledgerstream.llm.packing import pack_documents
from ledgerstream.llm.quality_model import fit_quality_model, quality_score
from ledgerstream.llm.quality_rules import quality_measures
from ledgerstream.llm.repeated_passages import repeated_passages
from ledgerstream.llm.token_files import read_token_files, write_token_files
from ledgerstream.llm.tokens import tokenizer_path
from ledgerstream.session import work_folder


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _counts(spans: str, kinds: tuple[str, ...]) -> dict[str, Column]:
    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return {f"n_{name}": count(kind) for kind, name in enumerate(kinds)}


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with a digest of the spans of
    known formats."""
    kinds = personal_data.KINDS
    return personal_data.find_personal_data(_read(spark, data_dir, "documents")).select(
        "doc_id", *(c.alias(n) for n, c in _counts("base_spans", kinds[:4]).items()),
        F.sha2(span_text(F.col("base_spans"), kinds), 256).alias("base_sha256"),
        span_text(F.col("spans"), kinds).alias("spans"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the measures behind it."""
    return quality_measures(_read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality of every document as learnt from four fifths of the labels;
    ``held_out`` marks the documents whose labels were not used."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(docs, _read(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(_read(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur
    more than once in the corpus, and how many of its words lie in repeated
    passages of 50 words."""
    return repeated_passages(_read(spark, data_dir, "documents"), words=50)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus resampled so that large sources weigh less, in random order."""
    return mix_sources(_read(spark, data_dir, "documents"))


def nearest_vectors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of largest inner product for every hundredth vector."""
    return largest_inner_products(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, with a digest of the spans of
    known formats."""
    docs, kinds = _read(spark, data_dir, "documents"), secret_scan.KINDS
    model = secret_scan.fit_secret_model(docs)
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), model).alias("s")).select("doc_id", "s.*")
    return found.select(
        "doc_id", *(c.alias(n) for n, c in _counts("base", kinds[:3]).items()),
        F.sha2(span_text(F.col("base"), kinds), 256).alias("base_sha256"),
        span_text(F.sort_array(F.concat("base", "added")), kinds).alias("spans"))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written to token files, and each document read back."""
    folder = work_folder(spark, "token-files")
    write_token_files(_read(spark, data_dir, "documents"), folder)
    return read_token_files(spark, folder)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus encoded with the default tokenizer and packed into sequences."""
    return pack_documents(_read(spark, data_dir, "documents"), tokenizer=tokenizer_path())


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of all conversations, after each group of a hundred was given
    the opening turns of its first one."""
    return conversation_tree(with_shared_openings(ordered_turns(_read(spark, data_dir, "conversations"))))


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(_read(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_text(_read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
