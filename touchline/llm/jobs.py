"""Ready-made runs of the text operators over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import match_items
from touchline.llm.divergence import judge
from touchline.llm.packing import pack
from touchline.llm.quality import fit_quality, quality_score
from touchline.llm.secrets import discovery_levels, secret_spans
from touchline.llm.simhash import near_duplicates
from touchline.llm.source_audit import audit_sources
from touchline.llm.substrings import remove_repeats
from touchline.llm.surrogates import replace_personal_data
from touchline.llm.web_archive import read_archive, write_archive
from touchline.llm.whitening import whiten
from touchline.session import run_dir
from touchline.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` of the folder."""
    return spark.read.parquet(table_path(root, name))


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder named by TOKENIZER_DIR, which every worker has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether labels of a document are kept from training: a third of all, by the id's CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """What every document shares with the benchmark items, in windows of ten words."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = match_items(docs, read_table(spark, root, "benchmark"))
    items = F.col("matches.items")
    return found.select(
        "doc_id",
        "matches.n_words",
        "matches.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("matches.n_hit") > 0).alias("contaminated"),
    )


def quality_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out())
    scored = docs.withColumn("score", quality_score(fit_quality(docs, labels))("text"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = pack(read_table(spark, root, "documents"), tokenizer_path(), length=2048)
    digest = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Where credentials stand in every document: counts of the known forms, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text"), discovery_levels(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of every document, and whether its make-up is usual for its language."""
    return judge(read_table(spark, root, "documents")).drop("class_distance", "word_distance")


def pseudonymised_documents(spark: SparkSession, root: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key)


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document also stands elsewhere, in strings of 400 bytes, and a digest of the rest."""
    found = remove_repeats(read_table(spark, root, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    spans = F.size("spans").cast("long").alias("n_spans")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), spans, F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each source apart."""
    return audit_sources(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading whitened components of every embedding, one row each."""
    found = whiten(read_table(spark, root, "embeddings"), components=8)
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"),
        "identity_error",
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to a web archive, then look every URL up in it; what the archive holds of each page."""
    pages, folder = read_table(spark, root, "pages"), run_dir(spark, "web-archive")
    write_archive(pages, folder)
    return read_archive(spark, folder, pages).select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
