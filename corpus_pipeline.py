"""Clean a document table for language-model training, stage by stage.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is all that the
stage before it kept, and returns a DataFrame.  Between two stages the
documents are written and read again, so a lost executor repeats one stage at
most.  All stages but the last return the columns they were given, whatever
their names.  A null text counts as an empty one: it is neither toxic, nor a
copy, nor contaminated.  Repeated rows are copies, of which one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darna.llm import bpe, decontamination, near_duplicates, secrets, toxicity
from darna.session import bound_batches, materialize

TOXIC_FROM = 0.7
BATCH_BYTES = 1 << 20  # the workers of all stages share the executors' memory
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones finds toxic; a text without words stays."""
    bound_batches(spark, BATCH_BYTES)
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where((toxicity.score(F.col("text"), model) < TOXIC_FROM) | (F.trim(F.coalesce("text", F.lit(""))) == ""))


def _with_rows(docs: DataFrame) -> DataFrame:
    """doc_id, text and the whole row, whose own columns no operator can touch."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates; different texts with the same doc_id are told apart."""
    bound_batches(spark, BATCH_BYTES)
    return near_duplicates.drop_near_duplicates(docs, NEAR_PERCENT)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat passages of the evaluation items."""
    bound_batches(spark, BATCH_BYTES)
    found = decontamination.find_passages(_with_rows(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), name="leak")
    return found.where("leak.n_hit = 0").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark, and count their characters anew; null texts stay as they are."""
    bound_batches(spark, BATCH_BYTES)
    clean = docs.withColumn("text", secrets.redact(F.col("text"), secrets.train(docs)))
    size = F.coalesce(F.char_length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", size).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed, with their number and the text that they decode to; a null text has none."""
    bound_batches(spark, BATCH_BYTES)
    tokens = docs.select("doc_id", "source", "lang", bpe.round_trip(F.col("text"), bpe.tokenizer_file("word_bpe_49k.json")).alias("t"))
    return tokens.select("doc_id", "source", "lang", "t.ids", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"), "t.decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
