import tracemalloc

import pyarrow as pa

import corpus_pipeline
from touchline.llm.text import utf8


def test_texts_are_copied_out_of_a_batch_a_few_at_a_time():
    texts = pa.array(["é" * 5_000, None, ""] * 2_000)
    tracemalloc.start()
    size = sum(map(len, utf8(texts.slice(1))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size == 1_999 * 10_000 and peak < 5_000_000


def test_pipeline_stages_hand_over_small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    try:
        docs = spark.range(2_500).selectExpr("id AS doc_id", "concat('text ', id) AS text").coalesce(1)
        corpus_pipeline.drop_near_duplicates(spark, docs, "")
        found = [row.n for row in docs.mapInArrow(sizes, "n long").collect()]
        assert sum(found) == 2_500 and max(found) <= 1_000
        spark.conf.set(key, "10")
        corpus_pipeline.drop_near_duplicates(spark, docs.limit(5), "")
        assert spark.conf.get(key) == "10"
    finally:
        spark.conf.set(key, before)
