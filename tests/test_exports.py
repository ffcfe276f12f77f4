"""Round trips: CSV export, JSON snapshot, published messages, encoded provider events, rewritten tables."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from touchline.operators import  stats
from touchline.plans import topic
from touchline.schema import ARCHIVE_SCHEMA, PROVIDER_SCHEMA
from touchline.sinks import exports
from touchline.sources import provider
from touchline.sources.tables import read_history


def test_csv_round_trip_with_awkward_text(spark, scratch):
    # Rows made up for the test: commas, quotes, an empty string, accents and NULLs.
    values = {f.name: None for f in ARCHIVE_SCHEMA.fields}
    odd = dict(values, id='a,"b"', team="Real Cañada", location="[1.0,2.0]", match_id=1, shot_xg=0.1, under_pressure=True)
    blank = dict(values)
    rows = [tuple(r[f.name] for f in ARCHIVE_SCHEMA.fields) for r in (odd, blank)]
    df = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    path = f"{scratch}/csv"
    exports.export_csv(df, path)
    exports.export_csv(df, path)
    assert_same_rows(exports.read_csv(spark, path, ARCHIVE_SCHEMA).collect(), df.collect())


def test_snapshot_replaces_previous(spark, data_dir, scratch):
    path = f"{scratch}/snapshot"
    history = read_history(spark, f"{data_dir}/sf0.01/event_history.parquet")
    exports.export_json_snapshot(stats.team_stats(history.limit(10)), path)
    expected = stats.team_stats(history)
    exports.export_json_snapshot(expected, path)
    back = spark.read.schema(expected.schema).json(path)
    assert_same_rows(back.collect(), expected.collect())
    assert len([f for f in back.inputFiles()]) == 1


def test_encoded_events_decode_to_the_same_row(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    clean = provider.normalize_events(spark.read.schema(PROVIDER_SCHEMA).parquet(f"{root}/provider_events.parquet"))
    encoded = topic.encode_events(spark, root)
    back = encoded.select("id", "key", F.from_json("value", PROVIDER_SCHEMA).alias("v")).select("key", "v.*")
    assert_same_rows(back.drop("key").collect(), clean.collect())
    assert encoded.where(~F.col("value").contains('"player":')).count() == 0  # nulls are written, not omitted


def test_published_match_messages_keep_index_order(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    fx = spark.read.parquet(f"{root}/fixtures.parquet")
    pe = spark.read.schema(PROVIDER_SCHEMA).parquet(f"{root}/provider_events.parquet")
    some = pe.select("match_id").distinct().limit(1).collect()[0].match_id
    comp = fx.where(F.col("match_id") == some).select("competition_id", "season_id").collect()[0]
    msgs = topic.match_messages(fx, pe, comp.competition_id, comp.season_id)
    decoded = msgs.select("match_id", "seq", F.from_json("value", PROVIDER_SCHEMA).alias("v")).select("match_id", "seq", "v.index")
    rows = decoded.where(F.col("match_id") == some).orderBy("seq").collect()
    assert [r["index"] for r in rows] == sorted(r["index"] for r in rows)
    assert len(rows) == pe.where(F.col("match_id") == some).count()


def test_published_match_folder_keeps_seq_order(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    fx = spark.read.parquet(f"{root}/fixtures.parquet")
    pe = spark.read.schema(PROVIDER_SCHEMA).parquet(f"{root}/provider_events.parquet")
    some = pe.select("match_id").distinct().limit(1).collect()[0].match_id
    comp = fx.where(F.col("match_id") == some).select("competition_id", "season_id").collect()[0]
    msgs = topic.match_messages(fx, pe, comp.competition_id, comp.season_id)
    exports.publish_match_messages(msgs, path=f"{scratch}/topic")
    lines = spark.read.text(f"{scratch}/topic/key={some}").collect()
    import json

    seqs = [json.loads(r.value)["seq"] for r in lines]
    assert seqs == sorted(seqs) and len(seqs) == pe.where(F.col("match_id") == some).count()


def test_csv_keeps_spaces_empty_text_and_line_breaks(spark, scratch):
    # Made-up names with all that a CSV file could lose.
    rows = [(1, " Real Cañada "), (2, ""), (3, None), (4, 'two\nlines, "quoted" \\ end'), (5, "\t")]
    df = spark.createDataFrame(rows, "id int, team string")
    exports.export_csv(df, f"{scratch}/csv")
    assert sorted(tuple(r) for r in exports.read_csv(spark, f"{scratch}/csv", df.schema).collect()) == rows
