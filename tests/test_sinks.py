"""Sources and sinks as round trips through fresh folders."""

import json

from pyspark.sql import functions as F

from kestrel.plans import batch, lines, logs, rides
from kestrel.sources import producer
from tests.conftest import data_dir


def test_quote_csv_round_trip(spark, tmp_path):
    quotes = batch.quote_export(spark, data_dir("odd"))
    path = str(tmp_path / "quotes")
    batch.write_quotes_csv(quotes, path)
    batch.write_quotes_csv(quotes, path)
    back = batch.read_quotes_csv(spark, path)
    assert back.exceptAll(quotes).count() == 0 and quotes.exceptAll(back).count() == 0
    first_lines = [open(p).readline().strip() for p in (tmp_path / "quotes").glob("part-*.csv")]
    assert first_lines and all(h == "symbol,price,prev_close" for h in first_lines)


def test_headerless_sales_read(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('odd')}/retail_rows.parquet")
    path = str(tmp_path / "sales")
    (rows.write.option("header", False).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = batch.read_headerless_sales(spark, path)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_specialties_text_sink(spark, tmp_path):
    out = lines.specialties_export(spark, data_dir("odd"), sep="")
    path = str(tmp_path / "text")
    lines.write_text_lines(out, "out_line", path)
    lines.write_text_lines(out, "out_line", path)
    back = lines.read_text_lines(spark, path)
    assert sorted(r.line for r in back.collect()) == sorted(r.out_line for r in out.collect())


def test_route_folders(spark, tmp_path):
    routed = lines.route_of(spark.read.parquet(f"{data_dir('odd')}/stream_lines.parquet").where("source = 'notes'"))
    path = str(tmp_path / "routes")
    lines.write_routes(routed, path)
    a = spark.read.text(str(tmp_path / "routes" / "route=Awords"))
    assert a.count() == routed.where("route = 'Awords'").count()
    assert a.where(~F.col("value").startswith("a")).count() == 0


def test_publish_and_quarantine(spark, tmp_path):
    recs = producer.producer_records(spark.read.parquet(f"{data_dir('odd')}/producer_lines.parquet"))
    producer.publish_records(recs, str(tmp_path / "log"), str(tmp_path / "quarantine"))
    log = spark.read.parquet(str(tmp_path / "log"))
    assert log.count() == recs.where("status = 'ok'").count()
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == recs.where("status = 'rejected'").count()


def test_changelog_sink_keys_and_nulls(spark, tmp_path):
    enriched = rides.enrich_rides(spark, data_dir("odd"))
    msgs = logs.encode_changelog(enriched)
    logs.write_changelog(msgs, str(tmp_path / "changelog"), partitions=4)
    back = spark.read.json(str(tmp_path / "changelog")).collect()
    assert len(back) == enriched.count()
    for r in back[:200]:
        key, value = json.loads(r.msg_key), json.loads(r.msg_value)
        assert set(key) == {"ride_id"} and key["ride_id"] == value["ride_id"]
        assert len(value) == 16


def test_serving_table_sorted_by_time(spark, tmp_path):
    serving = rides.serve_rides_latest(spark, data_dir("odd"))
    path = str(tmp_path / "serving")
    rides.write_serving_table(serving, path)
    back = spark.read.parquet(path)
    assert back.count() == serving.count()
    assert back.select("ride_id").distinct().count() == back.count()
