"""Window tables kept by the live job equal those of the whole archive, whatever the order of delivery."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from touchline.plans.tables import Tables
from touchline.operators.windows import window_tables, with_event_time
from touchline.streaming.archive import LiveJob
from touchline.streaming.windows import read_window_tables, window_tables_sink


def test_newest_match_first_and_a_retried_batch(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.01")
    feed = t.decoded_feed.drop("delivered_at", "value").persist()
    ids = [r.match_id for r in feed.select("match_id").distinct().dropna().orderBy(F.desc("match_id")).limit(4).collect()]
    job = LiveJob(f"{scratch}/archive", "t", matches_sink=window_tables_sink(t.kickoffs, f"{scratch}/tables"))
    some = feed.where(F.col("match_id").isin(ids))
    late = F.col("offset") % 7 == 0
    batches = [some.where((F.col("match_id") == i) & ~late) for i in ids] + [some.where(late)]
    for number, batch in enumerate(batches):
        job(batch, number)
    job(batches[-1], len(batches) - 1)
    expected = window_tables(with_event_time(some, t.kickoffs))
    assert expected.count() > 0
    assert_same_rows(read_window_tables(spark, f"{scratch}/tables").collect(), expected.collect())
    feed.unpersist()
