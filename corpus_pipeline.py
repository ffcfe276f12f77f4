"""From raw documents to packed training sequences, one table per stage.

Each stage takes the documents that the one before kept and returns the same
columns, but for the last, which returns the packed pieces. Stages are written
to Parquet and read again, so a lost executor or a restart costs one stage at
most, and every stage can be inspected. The stages limit the session's Arrow
batches, as they hand whole texts to Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.decontamination import decontaminate
from touchline.llm.jobs import held_out, read_table, tokenizer_path
from touchline.llm.packing import pack
from touchline.llm.quality import fit_quality, quality_score
from touchline.llm.secrets import redact_secrets
from touchline.llm.simhash import keep_one
from touchline.session import run_dir

#: Texts that go to a Python worker at a time. Both sides hold a batch in memory, and keep the room for the next.
BATCH_ROWS = 1_000


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to BATCH_ROWS; a smaller setting stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier puts into class 0."""
    limit_batches(spark)
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return docs.where(quality_score(fit_quality(docs, labels))("text") >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with fingerprints within four bits."""
    limit_batches(spark)
    return keep_one(docs, shingle=4, distance=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts, and drop texts that are mostly such passages."""
    limit_batches(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and place them in sequences of 2,048 tokens."""
    limit_batches(spark)
    return pack(docs, tokenizer_path(), length=2048)


STAGES = [
    ("quality", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result is that of the last."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
