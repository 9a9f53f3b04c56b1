"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (byte_pairs, exact_copies, filter_audit, host_rules, language, main_text, mixing,
                          quality, repeats, simhash, spelling, token_counts, toxicity)
from eventide.llm.texts import word_count
from eventide.sources.tables import read_table


def _bucket(parts: int) -> Column:
    """Deals the documents into ``parts`` by their id, to hold some out of the fitting."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that is never learned from.  Texts without
    letters are ``und``.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _bucket(4) == 2
    model = language.fit_language_model(docs.where(~held_out), "text", "lang")
    return docs.select("doc_id", held_out.alias("held_out"),
                       language.language_column(spark, model, F.col("text")).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score and verdict, learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = _bucket(5) == 0
    model = toxicity.fit_toxicity_model(docs, labels.where(~held_out), "doc_id", "text", "toxic")
    return docs.select("doc_id", held_out.alias("held_out"),
                       toxicity.toxicity_column(spark, model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score and verdict, learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = _bucket(5) == 0
    model = quality.fit_quality_model(docs, labels.where(~held_out), "doc_id", "text", "quality")
    return docs.select("doc_id", held_out.alias("held_out"),
                       quality.quality_column(spark, model, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with the same text, white space aside."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"), "doc_id", "text")


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints lie within two bits of each other."""
    return simhash.near_copies(read_table(spark, data_dir, "documents"), "doc_id", "text")


def source_weight(place: Column) -> Column:
    """Weights 3, 1, 2, repeating, by the position of the source."""
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place % 3 + 1).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    docs = read_table(spark, data_dir, "documents") \
        .select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = mixing.mix_sources(docs, "doc_id", "source", F.col("size"), source_weight)
    return mix.select("row.doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's byte-level BPE ids and of what they decode to."""
    vocabulary = byte_pairs.load_vocabulary(vocabulary_path())
    encoded = read_table(spark, data_dir, "documents") \
        .select("doc_id", byte_pairs.encode_column(spark, vocabulary, F.col("text")).alias("found"))
    return encoded.select(
        "doc_id", (F.length("found.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"), "found.decoded_sha256")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has under a unigram vocabulary."""
    counts = token_counts.token_count_column(
        spark, byte_pairs.load_vocabulary(vocabulary_path()), F.col("text"))
    return read_table(spark, data_dir, "documents").select("doc_id", counts.alias("found")) \
        .select("doc_id", "found.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of the documents that hold a passage found earlier, and where it was cut."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"), "doc_id", "text")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether it is kept, with each source taken as a host."""
    return host_rules.judge_documents(read_table(spark, data_dir, "documents"), "doc_id", "text", "source")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page, without what surrounds it."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"), "page_id", "url", "html")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove, by source, for every order in which they could run.

    A: under 50 words.  B: under 65% distinct words.  C: over 5% capital letters.  D: holds one of
    ``#$%&*|``.  E: the same text as a document of smaller id.
    """
    measured = filter_audit.text_measures(read_table(spark, data_dir, "documents"), "doc_id", "text", "source")
    marks = read_table(spark, data_dir, "labels").where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")) \
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.mark_later_copies(measured, "doc_id", "digest") \
        .join(marks, F.col("doc_id") == F.col("_id"), "left")
    failures = {"A": F.col("n_words") < 50, "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
                "C": 100 * F.col("n_capitals") > 5 * F.col("n_chars"), "D": F.col("has_symbols"),
                "E": F.col("is_copy")}
    return filter_audit.audit_filters(rows, "part", failures, F.col("good"), F.col("toxic"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The common spelling of each word of seven letters or more, with misspellings made up in the texts.

    In one of 31 words, picked by document and word, a letter is missing.
    """
    def misspell(word: Column) -> Column:
        draw = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
        return spelling.drop_letter(word, draw, 31)

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    words = spelling.word_counts(docs, "text", r"A-Za-z\u00C0-\u00FF", 7, 2, misspell)
    return spelling.group_variants(words)
