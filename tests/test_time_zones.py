"""Event times are TIMESTAMP_NTZ meaning UTC: results do not depend on the session time zone."""

from tests.compare import assert_same_rows
from touchline.plans import reports, topic


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        windows_ny = reports.window_tables(spark, root).collect()
        late_ny = topic.out_of_order_messages(spark, root).collect()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert_same_rows(reports.window_tables(spark, root).collect(), windows_ny)
        assert_same_rows(topic.out_of_order_messages(spark, root).collect(), late_ny)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
