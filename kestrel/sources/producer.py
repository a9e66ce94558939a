"""Producer files to keyed log records, and decoding of the ride and dimension messages.

A console producer is fed text files of ``keyJson@@@valueJson`` lines (the users topic
carries no key).  These jobs turn the landed lines into keyed records and decode them
against declared schemas.  JSON is inspected with Spark's VARIANT functions, so a
field's JSON type (string, number, object, null) is known exactly, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

KEY_SEPARATOR = "@@@"
KEYED_TOPICS = ("rides", "riders", "drivers")

RIDE_STRING_FIELDS = ["ride_id", "rider_id", "driver_id", "location_id", "ride_status"]
RIDE_NUMBER_FIELDS = ["amount", "start_lat", "start_lng", "dest_lat", "dest_lng"]
RIDE_MESSAGE_COLUMNS = ["line_id", "ride_id", "rider_id", "driver_id", "location_id", "amount",
                        "ride_status", "start_lat", "start_lng", "dest_lat", "dest_lng"]

# Entity key and attribute field of each dimension topic.
DIMENSION_FIELDS = {"riders": ("rider_id", "membership_status"),
                    "drivers": ("driver_id", "vehicle_type")}
DIMENSION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


# --- JSON helpers ----------------------------------------------------------------

def json_type(v: Column, path: str | None = None) -> Column:
    """The JSON type name of a parsed value, or of the member at ``path``; null when
    absent, ``VOID`` for JSON null."""
    x = v if path is None else F.variant_get(v, path, "variant")
    return F.schema_of_variant(x)


def parsed_once(json_text: Column) -> Column:
    """Parse JSON text into a VARIANT as a generated column.

    Predicates that test the parsed value (type checks per field) are not pushed
    below a generator, so the text is parsed once per row instead of once per test.
    Invalid JSON gives a null value; the row is kept."""
    return F.explode(F.array(F.try_parse_json(json_text)))


def is_json_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def is_number_type(t: Column) -> Column:
    return t.rlike(_NUMBER_TYPES)


# --- keyed records ---------------------------------------------------------------

def producer_records(lines: DataFrame) -> DataFrame:
    """Keyed log records from producer lines: ``(line_id, topic, msg_key, msg_value,
    status)``.

    One trailing carriage return is removed; blank lines (spaces and tabs only) and
    ``#`` comments give no row.  Keyed topics split at the first separator; a line
    without it is ``rejected`` with null key and value.  The users topic has no key.
    """
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    d = lines.select("line_id", "topic", "file_name", "line_no", line.alias("line"))
    d = d.where(~F.col("line").rlike(r"^[ \t]*\z") & ~F.col("line").startswith("#"))
    keyed = F.col("topic").isin(*KEYED_TOPICS)
    pos = F.instr(F.col("line"), KEY_SEPARATOR)
    has_sep = pos > 0
    key = F.when(keyed & has_sep, F.substring(F.col("line"), F.lit(1), pos - 1))
    value = (F.when(~keyed, F.col("line"))
              .when(has_sep, F.substring(F.col("line"), pos + len(KEY_SEPARATOR), F.lit(1 << 30))))
    status = F.when(keyed & ~has_sep, F.lit("rejected")).otherwise(F.lit("ok"))
    return d.select("line_id", "topic", key.alias("msg_key"), value.alias("msg_value"),
                    status.alias("status"), "file_name", "line_no", "line")


def ingest_producer_lines(spark: SparkSession, base: str) -> DataFrame:
    """Landed producer lines as keyed log records per topic, with rejected lines flagged."""
    return producer_records(read_table(spark, base, "producer_lines")).select(
        "line_id", "topic", "msg_key", "msg_value", "status")


def producer_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Keyed-topic lines without the key separator, with their file and line number."""
    recs = producer_records(read_table(spark, base, "producer_lines"))
    return recs.where(F.col("status") == "rejected").select("line_id", "topic", "file_name", "line_no", "line")


def publish_records(records: DataFrame, path: str, quarantine_path: str) -> None:
    """Write ok records per topic in line order and rejected lines to a quarantine
    folder.  Each topic is a folder; rows are range-partitioned on (topic, file, line)
    and sorted inside each file, so a busy topic is written by many tasks while the
    files still hold consecutive runs of lines."""
    ok = records.where(F.col("status") == "ok")
    (ok.repartitionByRange("topic", "file_name", "line_no")
       .sortWithinPartitions("topic", "file_name", "line_no")
       .write.mode("overwrite").partitionBy("topic").parquet(path))
    (records.where(F.col("status") == "rejected").select("line_id", "topic", "file_name", "line_no", "line")
            .write.mode("overwrite").parquet(quarantine_path))


# --- ride messages ---------------------------------------------------------------

def _text_of(v: Column, name: str) -> Column:
    """A string field's text.  Parsing to a variant drops how a number was written (1.50, 1e3), so
    numbers are read from ``_texts``, the fields of the message with such numbers put in quotes."""
    return F.when(is_number_type(json_type(v, f"$.{name}")), F.col(f"_texts.{name}")).otherwise(
        F.try_variant_get(v, f"$.{name}", "string"))


def decode_ride_values(records: DataFrame) -> DataFrame:
    """Decode ride message values into the declared ride schema, with a ``reject_reason``
    column that is null for accepted rows.

    The value must be a JSON object.  String fields take JSON strings, and numbers as
    their text; number fields take JSON numbers only.  Absent fields and JSON null give
    null; unknown fields are ignored.
    """
    quoted = F.regexp_replace("msg_value", rf'"({"|".join(RIDE_STRING_FIELDS)})"\s*:\s*(-?[0-9][0-9.eE+-]*)', '"$1":"$2"')
    texts = F.from_json(quoted, ", ".join(f"{f} string" for f in RIDE_STRING_FIELDS))
    d = records.select("line_id", "msg_value", parsed_once(F.col("msg_value")).alias("_v"), texts.alias("_texts"))
    vv = F.col("_v")
    bad_number = F.lit(False)
    for f in RIDE_NUMBER_FIELDS:
        t = json_type(vv, f"$.{f}")
        bad_number = bad_number | ~(is_absent_or_null(t) | is_number_type(t))
    reason = (F.when(vv.isNull(), F.lit("not valid JSON"))
               .when(~is_json_object(vv), F.lit("not a JSON object"))
               .when(bad_number, F.lit("non-numeric value in a number field")))
    cols = {f: _text_of(vv, f) for f in RIDE_STRING_FIELDS}
    cols.update({f: F.try_variant_get(vv, f"$.{f}", "double") for f in RIDE_NUMBER_FIELDS})
    return d.select("line_id", *[cols[c].alias(c) for c in RIDE_MESSAGE_COLUMNS[1:]],
                    reason.alias("reject_reason"), "msg_value")


def ride_records(spark: SparkSession, base: str) -> DataFrame:
    recs = producer_records(read_table(spark, base, "producer_lines"))
    return recs.where((F.col("topic") == "rides") & (F.col("status") == "ok"))


def decode_ride_messages(spark: SparkSession, base: str) -> DataFrame:
    """Ride messages from the producer files decoded into the typed ride schema."""
    decoded = decode_ride_values(ride_records(spark, base))
    return decoded.where(F.col("reject_reason").isNull()).select(*RIDE_MESSAGE_COLUMNS)


def ride_message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Ride lines that failed decoding, with the reason, for the quarantine folder."""
    decoded = decode_ride_values(ride_records(spark, base))
    return decoded.where(F.col("reject_reason").isNotNull()).select("line_id", "msg_value", "reject_reason")


# --- dimension changelog ---------------------------------------------------------

def decode_dimension_values(records: DataFrame) -> DataFrame:
    """Rider and driver upserts as a version history: ``(line_id, topic, entity_id,
    name, attribute, last_updated_at, is_delete)`` plus ``reject_reason``.

    The key must be a JSON object with a string id.  A value of ``null`` is a delete;
    any other value must be a JSON object whose ``last_updated_at``, when present, reads
    as ``yyyy-MM-dd HH:mm:ss`` in UTC.
    """
    d = records.select("line_id", "topic", "msg_key", "msg_value", parsed_once(F.col("msg_key")).alias("_k"))
    d = d.select("*", parsed_once(F.col("msg_value")).alias("_v"))
    k, v = F.col("_k"), F.col("_v")
    key_type = F.schema_of_variant(F.variant_get(k, "$.rider_id", "variant"))
    key_type = F.when(F.col("topic") == "riders", key_type).otherwise(
        F.schema_of_variant(F.variant_get(k, "$.driver_id", "variant")))
    entity = F.when(F.col("topic") == "riders", F.try_variant_get(k, "$.rider_id", "string")) \
              .otherwise(F.try_variant_get(k, "$.driver_id", "string"))
    is_delete = F.trim(F.col("msg_value")) == "null"
    ts_type = json_type(v, "$.last_updated_at")
    ts_text = F.try_variant_get(v, "$.last_updated_at", "string")
    ts = F.try_to_timestamp(ts_text, F.lit(DIMENSION_TIME_FORMAT))
    ts_ok = is_absent_or_null(ts_type) | ((ts_type == "STRING") & ts.isNotNull())
    attribute = F.when(F.col("topic") == "riders", F.try_variant_get(v, "$.membership_status", "string")) \
                 .otherwise(F.try_variant_get(v, "$.vehicle_type", "string"))
    reason = (F.when(~is_json_object(k) | ~F.coalesce(key_type == "STRING", F.lit(False)), F.lit("bad key"))
               .when(is_delete, F.lit(None))
               .when(~is_json_object(v), F.lit("value is not a JSON object"))
               .when(~ts_ok, F.lit("unreadable last_updated_at")))
    live = ~is_delete
    return d.select(
        "line_id", "topic", entity.alias("entity_id"),
        F.when(live, F.try_variant_get(v, "$.name", "string")).alias("name"),
        F.when(live, attribute).alias("attribute"),
        F.when(live, ts).alias("last_updated_at"),
        is_delete.alias("is_delete"), reason.alias("reject_reason"), "msg_key", "msg_value")


def decode_dimension_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Rider and driver upsert messages as a version history; a null value is a delete."""
    recs = producer_records(read_table(spark, base, "producer_lines"))
    recs = recs.where(F.col("topic").isin(*DIMENSION_FIELDS) & (F.col("status") == "ok"))
    decoded = decode_dimension_values(recs)
    return decoded.where(F.col("reject_reason").isNull()).select(
        "line_id", "topic", "entity_id", "name", "attribute", "last_updated_at", "is_delete")
