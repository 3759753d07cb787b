"""The operators with their production settings, over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.exact_copies import exact_copy_groups
from lodestar.llm.languages import language_of, language_profiles
from lodestar.llm.mixing import Mix
from lodestar.llm.near_duplicates import near_duplicate_groups
from lodestar.llm.neighbours import nearest_neighbours
from lodestar.llm.packing import packed_documents
from lodestar.llm.personal_data import personal_spans
from lodestar.llm.quality import QualityModel, learn_quality, quality_score
from lodestar.llm.ranked_search import best_documents
from lodestar.llm.simhash import similar_fingerprints
from lodestar.llm.token_counts import counted_documents
from lodestar.sources.tables import load_table

#: Score from which a document counts as good.
GOOD = 0.7


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicate_groups(load_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def _part(parts: int) -> Column:
    """Number of the part, from 0, that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts, of which the one with the largest id stays."""
    return exact_copy_groups(load_table(spark, tables_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of each document: half as many again as there are, weights 3, 1 and 2 in turn."""
    return Mix(load_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2).taken()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of a document lies in the training sequences, with a checksum of its tokens."""
    packed = packed_documents(load_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", F.col("piece").cast("int"), "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones."""
    docs = load_table(spark, tables_dir, "documents")
    profiles = language_profiles(docs.where(_part(5) != 0))
    found = docs.select("doc_id", (_part(5) == 0).alias("held_out"), language_of("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """The quality classifier, fitted on three quarters of the labelled documents."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = load_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return learn_quality(docs.where(_part(4) != 2).join(labels, "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document and whether it counts as good."""
    score = quality_score("text", quality_model(spark, tables_dir))
    docs = load_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", (_part(4) == 2).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = load_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in each document, and of the words that reveal it."""
    found = personal_spans(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of unigram tokens of each document."""
    return counted_documents(load_table(spark, tables_dir, "documents"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles differ in at most three bits."""
    return similar_fingerprints(load_table(spark, tables_dir, "documents"), shingle_words=3)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return best_documents(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"), k=50)
