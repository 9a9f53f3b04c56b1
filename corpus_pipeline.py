"""From raw documents to token ids for training, in five stages.

``run(spark, data_dir)`` applies the stages to the ``documents`` table.  Each stage gets
what the one before kept, works on all of it, and its result is written to the shared
folder before the next begins, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_pairs, exact_copies, language, mixing, simhash
from eventide.llm.queries import source_weight, vocabulary_path
from eventide.llm.texts import store, word_count
from eventide.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without letters go.

    Where no document names its language, all that have letters stay.
    """
    model = language.fit_language_model(docs, "text", "lang")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"),
                        language.language_column(spark, model, F.col("text"))["lang_pred"].alias("found"))
    return found.where(F.col("found") != language.UNDETERMINED).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group with the same text, also where rows share an id or have none.

    Rows are told apart by text, length and id, so another text under the id of a copy stays.
    """
    def key(digest: Column, length: Column) -> Column:
        return F.concat_ws("/", digest, length, "doc_id").alias("key")

    size = F.coalesce(F.length("text"), F.lit(0))
    kept = exact_copies.exact_copies(docs, "doc_id", "text").where("kept") \
        .select(key(F.col("text_sha256"), F.col("size")))
    # One key for both steps, so that whole texts are shuffled once.
    rows = docs.select(F.struct("*").alias("row"), key(exact_copies.text_digest(F.col("text")), size))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies: the smallest id, null last.

    Rows are told apart by id and text, so another text under the id of a copy stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                   F.xxhash64("text").alias("high"), F.hash("text").alias("low")).alias("key")
    groups = simhash.near_copies(docs.select(key, "text"), "key", "text", shingle=3, max_bits=2)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("key"))
    return docs.select(F.struct("*").alias("row"), key).join(copies, "key", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    mix = mixing.mix_sources(docs, "doc_id", "source", word_count(F.col("text")), source_weight)
    return mixing.repeat_rows(mix)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers.

    ``restored`` tells whether the ids decode to exactly the bytes of the text.
    """
    vocabulary = byte_pairs.load_vocabulary(vocabulary_path())
    encoded = docs.select("doc_id", "source", "lang", "text",
                          byte_pairs.encode_column(spark, vocabulary, F.col("text")).alias("found"))
    return encoded.select("doc_id", "source", "lang", F.col("found.ids").alias("token_ids"),
                          (F.length("found.ids") / 4).cast("bigint").alias("n_tokens"),
                          (F.col("found.decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)).alias("restored"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("mixing sources", mix_to_weights),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded training mix of the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
