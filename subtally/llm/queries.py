"""Queries that run the corpus operators on the tables in a data directory, using production settings.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, isnotnull, length, lit, sha2

from subtally.llm import bpe
from subtally.llm.decontamination import flag_contaminated
from subtally.llm.jaccard import find_jaccard_components
from subtally.llm.language import (
    LanguageClassifier,
    identify_language,
    train_language_classifier,
)
from subtally.llm.licenses import scan_licenses
from subtally.llm.neighbours import find_nearest_neighbours
from subtally.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from subtally.llm.sharding import shard_by_bytes
from subtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from subtally.llm.warc import base32_sha1, write_archive
from subtally.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from classifier training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the multilingual vocabulary in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def language_classifier(spark: SparkSession, data_dir: str) -> LanguageClassifier:
    """Train the language classifier on the documents that are not held out."""
    return train_language_classifier(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard similarity threshold of 0.75."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of near-equal byte size, with a checksum of each text after the shuffle."""
    return shard_by_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), shards=16
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    predictions = identify_language(
        read_table(spark, data_dir, "documents"), language_classifier(spark, data_dir)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read them back via the capture index, and report payload sizes and digests."""
    pages = read_table(spark, data_dir, "pages").filter(isnotnull("page_id"))
    archive = write_archive(pages, target or new_scratch_path(spark, "archive"))
    return archive.read(archive.locate(pages)).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic from its text alone."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_hits",
        "n_quoted",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for licence phrases and notices."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenized(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the texts and decode them as a check, returning (doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids)."""
    return bpe.round_trip(
        docs.select("doc_id", "text"), rank_file(tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def curve_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    ).neighbours
