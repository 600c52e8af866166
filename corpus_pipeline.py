"""Corpus preprocessing: language and toxicity filtering, near-duplicate removal, decontamination and tokenization.

Every stage takes (spark, docs, sf_dir) and processes all of `docs`. Training and reference data come from the
tables in `sf_dir`. The four filters preserve the input columns, regardless of their names, and return an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from subtally.llm import queries
from subtally.llm.decontamination import drop_contaminated
from subtally.llm.jaccard import drop_near_duplicates
from subtally.llm.language import UNDETERMINED, identify_language
from subtally.llm.toxicity import score_toxicity
from subtally.sources.scratch import materialize

# Texts below this score match none of the trained languages. Short and mixed-language texts score above it.
MIN_LANGUAGE_SCORE = 0.15


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in one of the corpus languages. Null texts and texts without letters are dropped."""
    identified = identify_language(
        _wrap_rows(docs), queries.language_classifier(spark, sf_dir)
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return identified.filter(is_known).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    scored = score_toxicity(_wrap_rows(docs), queries.toxicity_model(spark, sf_dir))
    return scored.filter(col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest id in each group. Texts without words are not deduplicated."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, even with altered values. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's token ids, token count, and digests of the ids and decoded text. Null is treated as empty."""
    return queries.tokenized(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each filter's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filters, (_, final_stage) = STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the text and the full row as a struct, so columns added by operators cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))
