"""Clean a document corpus for training, stage by stage.

Documents without a recognisable language go, one document of each group of near copies stays, documents
that hold benchmark items go, secrets are masked, and the rest is planned as a mixture of its sources.
Every stage reads what the one before wrote.

Defined cases: extra columns stay as they are, whatever their names; texts without a letter or missing ones go in the
first stage; rows without an id are documents of their own; of rows equal in id and text one stays; no documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.jaccard_join import similar_documents
from tidemark.llm.language_id import UNKNOWN, learn, predict
from tidemark.llm.mixing import mix_sources
from tidemark.llm.secret_scan import redact_secrets
from tidemark.llm.storage import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language; a missing ``lang`` is filled with the predicted one."""
    # Columns of the input that are named like the prediction's step aside meanwhile.
    aside = {c: f"_{c}_of_input" for c in ("lang_pred", "score") if c in docs.columns}
    rows = docs.withColumnsRenamed(aside)
    known = predict(rows, learn(rows)).where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred"))
    return known.drop("lang_pred", "score").withColumnsRenamed({b: a for a, b in aside.items()}).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each component; of rows equal in id and text, one."""
    first = similar_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that holds a benchmark item."""
    # Documents go by their content here, so that rows without an id are told apart.
    own = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    leaks = find_leaks(own.select(F.col("_key").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return own.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    masked = redact_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def plan_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add how often and in which order training reads each document."""
    return mix_sources(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mixture", plan_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
