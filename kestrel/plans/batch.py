"""Batch ETL jobs: API user loads, sales ranking, quote export, rating frequencies,
partner upserts and their gate, lookup and snapshots, profile upserts and report logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.latest import latest_by_key, upsert_merge
from kestrel.operators.ordered import running_aggregates, time_bucket
from kestrel.sources.producer import is_json_object, json_type, parsed_once
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

LOG_BUCKET_SECONDS = 60

# --- API user load ---------------------------------------------------------------

USER_FIELDS = {"first_name": "$.results[0].name.first", "last_name": "$.results[0].name.last",
               "country": "$.results[0].location.country",
               "username": "$.results[0].login.username",
               "password": "$.results[0].login.password", "email": "$.results[0].email"}


def flatten_user_responses(responses: DataFrame) -> DataFrame:
    """The first result of each fetched response flattened to six string fields, with a
    ``reject_reason`` (null for loaded rows)."""
    d = responses.select("response_id", "http_status", parsed_once(F.col("body")).alias("_v"))
    vv = F.col("_v")
    results_type = json_type(vv, "$.results")
    has_first = F.variant_get(vv, "$.results[0]", "variant").isNotNull()
    fields = {k: F.try_variant_get(vv, p, "string") for k, p in USER_FIELDS.items()}
    missing = F.lit(False)
    for c in fields.values():
        missing = missing | c.isNull()
    reason = (F.when(F.col("http_status") != 200, F.lit("status is not 200"))
               .when(~is_json_object(vv), F.lit("body is not a JSON object"))
               .when(~F.coalesce(results_type.startswith("ARRAY"), F.lit(False)) | ~has_first,
                     F.lit("no results"))
               .when(missing, F.lit("a required field is absent or null")))
    return d.select("response_id", *[c.alias(k) for k, c in fields.items()], reason.alias("reject_reason"))


def api_user_load(spark: SparkSession, base: str) -> DataFrame:
    """Users flattened from the fetched API responses, ready for a required-column table."""
    flat = flatten_user_responses(read_table(spark, base, "api_responses"))
    return flat.where(F.col("reject_reason").isNull()).drop("reject_reason")


def bulk_load_users(spark: SparkSession, users: DataFrame, staging_path: str, table: str) -> None:
    """Stage users as headerless CSV, then append the staged rows into ``table``, whose
    columns are all required.  A null fails the load before anything is appended; line
    breaks, quotes, blanks and empty strings arrive unchanged."""
    cols = ["first_name", "last_name", "country", "username", "password", "email"]
    required = [F.coalesce(F.col(c), F.raise_error(F.lit(f"{c} is required")).cast("string")).alias(c) for c in cols]
    # Staged rows hold no nulls, so the null marker is a character that no field is equal to.
    form = {"header": False, "quoteAll": True, "escape": '"', "nullValue": "\x01", "emptyValue": "", "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    users.select(*required).write.mode("errorifexists").options(**form).csv(staging_path)
    schema = ", ".join(f"{c} string" for c in cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(f'{c} string NOT NULL' for c in cols)}) USING parquet")
    staged = spark.read.schema(schema).options(**form, multiLine=True).csv(staging_path)
    staged.write.insertInto(table)


# --- sales ranking ---------------------------------------------------------------

def category_sales(rows: DataFrame) -> DataFrame:
    """Quantity and total (price times quantity) per category; null categories left out."""
    return (rows.where(F.col("category").isNotNull()).groupBy("category")
                .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
                     F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0.0)).alias("total")))


def top_k(df: DataFrame, k: int, order: list, partition: list | None = None) -> DataFrame:
    """Rank rows (1, 2, ... with no gaps) and keep ranks up to ``k``.  Spark keeps the
    top ``k`` of every task before the final single exchange."""
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def category_sales_report(spark: SparkSession, base: str) -> DataFrame:
    """Quantity and sales total of every category in the headerless sales file."""
    return category_sales(read_table(spark, base, "retail_rows"))


def top_categories(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k categories with the largest sales totals from the headerless sales file."""
    sales = category_sales(read_table(spark, base, "retail_rows"))
    return top_k(sales, k, [F.col("total").desc(), F.col("category").asc()]).select(
        "rank", "category", "quantity", "total")


def read_headerless_sales(spark: SparkSession, path: str) -> DataFrame:
    """A headerless sales CSV read with a declared schema."""
    return spark.read.schema("line_no bigint, category string, price double, quantity bigint") \
                     .option("header", False).csv(path)


# --- quotes and ratings ----------------------------------------------------------

def quote_export(spark: SparkSession, base: str) -> DataFrame:
    """Polled quotes as (symbol, price, previous close)."""
    return read_table(spark, base, "stock_snapshots").select("symbol", "price", "prev_close")


def write_quotes_csv(quotes: DataFrame, path: str) -> None:
    """CSV where every part file starts with one header line; earlier output in the
    folder is replaced.  Parts are written in parallel, never through one task."""
    (quotes.write.mode("overwrite").option("header", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_quotes_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("symbol string, price double, prev_close double").option("header", True).csv(path)


RATING_COLUMNS = ["strong_buy", "buy", "sell", "strong_sell"]


def most_frequent_ratings(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """The k most frequent values of each analyst rating column."""
    snaps = read_table(spark, base, "stock_snapshots")
    long = snaps.unpivot([], RATING_COLUMNS, "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_k(counts, k, [F.col("occurrences").desc(), F.col("value").asc()], ["column_name"])
    return ranked.select("column_name", "rank", F.col("value").cast("int"), "occurrences")


# --- partners --------------------------------------------------------------------

PARTNER_ORDER = ["loaded_at", "load_id", "row_no"]


def final_partners(loads: DataFrame) -> DataFrame:
    """Partner loads applied in order (loaded_at, load_id, row_no) as upserts where the
    incoming row wins: one row per partner with its last name, status and load."""
    latest = latest_by_key(loads.select("partner_id", "loaded_at", "load_id", "row_no", "name", "status"),
                           ["partner_id"], [F.col(c) for c in PARTNER_ORDER])
    return latest.select("partner_id", "name", "status", F.col("load_id").alias("last_load_id"))


def upsert_partners(spark: SparkSession, base: str) -> DataFrame:
    """The final partner table after all loads."""
    return final_partners(read_table(spark, base, "partner_loads"))


def apply_partner_load(table: DataFrame, load: DataFrame) -> DataFrame:
    """One load merged into an existing partner table (partner_id, name, status,
    last_load_id).  A load that a partner's row already holds, or a newer one than it,
    changes nothing, so loads may be applied again in any order."""
    held = table.select("partner_id", F.col("last_load_id").alias("held"))
    load = load.join(held, "partner_id", "left").where("held IS NULL OR load_id >= held")
    updates = load.select("partner_id", "name", "status", F.col("load_id").alias("last_load_id"),
                          "row_no")
    return upsert_merge(table, updates, ["partner_id"], [F.col("row_no")])


def partner_count_gate(spark: SparkSession, base: str) -> DataFrame:
    """Active partners after the upserts and the branch they choose."""
    counted = upsert_partners(spark, base).agg(F.count_if(F.col("status")).alias("active_partners"))
    return counted.select("active_partners",
                          F.when(F.col("active_partners") > 0, F.lit("process")).otherwise(F.lit("notify"))
                          .alias("branch"))


# Partner id looked up by the registered lookup query.
LOOKUP_PARTNER_ID = 15


def partner_lookup(spark: SparkSession, partners: DataFrame, partner_id: int) -> DataFrame:
    """At most one partner row by id; the id is a bound parameter, never spliced in."""
    return spark.sql("SELECT partner_id, name, status FROM {partners} WHERE partner_id = :pid LIMIT 1",
                     args={"pid": partner_id}, partners=partners)


def partner_point_lookup(spark: SparkSession, base: str) -> DataFrame:
    """One partner of the upserted table, looked up by id."""
    return partner_lookup(spark, upsert_partners(spark, base), LOOKUP_PARTNER_ID)


# Run date of the registered snapshot query.
SNAPSHOT_RUN_DATE = dt.date(2025, 3, 15)


def partner_snapshot_of(loads: DataFrame, run_date: dt.date) -> DataFrame:
    """The partner table as of the end of ``run_date`` (UTC)."""
    cutoff = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    snap = final_partners(loads.where(F.col("loaded_at") < F.lit(cutoff)))
    return snap.select(F.lit(run_date).alias("snapshot_date"), "partner_id", "name", "status")


def partner_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The dated partner snapshot of the registered run date."""
    return partner_snapshot_of(read_table(spark, base, "partner_loads"), SNAPSHOT_RUN_DATE)


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write a snapshot as its date partition, replacing only that partition."""
    (snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("snapshot_date").parquet(path))


def read_snapshot(spark: SparkSession, path: str, run_date: dt.date) -> DataFrame:
    """Read one date back; the filter on the partition column prunes the others."""
    return spark.read.parquet(path).where(F.col("snapshot_date") == F.lit(run_date)) \
                .select("snapshot_date", "partner_id", "name", "status")


# --- profiles --------------------------------------------------------------------

def latest_profiles(updates: DataFrame) -> DataFrame:
    """The users table upserted on user_id: newest last_updated_at (null loses), then
    log_time, log_partition, log_offset."""
    return latest_by_key(updates, ["user_id"], [F.col("last_updated_at"), F.col("log_time"),
                                                F.col("log_partition"), F.col("log_offset")])


def total_followers(spark: SparkSession, base: str) -> DataFrame:
    """Users and their total followers after upserting the profile topic."""
    users = latest_profiles(read_table(spark, base, "profile_updates"))
    return users.agg(F.count(F.lit(1)).alias("users"), F.sum("followers").cast("bigint").alias("total_followers"))


def step_to_multiple(spark: SparkSession, base: str) -> DataFrame:
    """Follower counts stepped down to a multiple of four, with the number of steps.

    The feedback loop "subtract one until divisible by four" has the closed form
    ``steps = pmod(followers, 4)``, which also holds for negative counts."""
    d = (read_table(spark, base, "profile_updates").dropDuplicates(["log_partition", "log_offset"])
         .where(F.col("followers").isNotNull()))
    steps = F.pmod(F.col("followers"), F.lit(4))
    return d.select("log_partition", "log_offset", "followers",
                    (F.col("followers").cast("bigint") - steps).alias("value"), steps.cast("int").alias("steps"))


def report_rows(updates: DataFrame, start: int | F.Column = 0) -> DataFrame:
    """Report-log rows (sn, report_date, user_id), one per profile record, numbered from
    ``start + 1`` in order of log_time, log_partition, log_offset with no gaps.

    The numbering is a running count along log time, computed per day bucket plus the
    counts of earlier days, so no single task numbers the whole log."""
    d = updates.dropDuplicates(["log_partition", "log_offset"]).select(
        "user_id", "log_time", "log_partition", "log_offset")
    d = running_aggregates(d, by=[], order=["log_time", "log_partition", "log_offset"],
                           bucket=time_bucket("log_time", LOG_BUCKET_SECONDS),
                           measures={"_n": ("count", F.lit(1))})
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return d.select((start_col.cast("bigint") + F.col("_n")).alias("sn"),
                    F.to_date("log_time").alias("report_date"), "user_id")


def append_report_serial(spark: SparkSession, base: str) -> DataFrame:
    """Report-log rows for every profile update, numbered after an empty table."""
    return report_rows(read_table(spark, base, "profile_updates"), 0)


def append_reports(spark: SparkSession, table: str, updates: DataFrame) -> None:
    """Create the report table if needed and append rows whose serial continues from
    the table's current maximum; existing rows are not rewritten."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (sn bigint, report_date date, user_id string) USING parquet")
    start = spark.table(table).agg(F.coalesce(F.max("sn"), F.lit(0))).first()[0]
    report_rows(updates, int(start)).write.insertInto(table)


# --- location table --------------------------------------------------------------

LOCATION_TABLE = "kestrel_locations"


def load_location_table(spark: SparkSession, rows: DataFrame, table: str = LOCATION_TABLE,
                        location: str | None = None) -> DataFrame:
    """Drop and create the lookup table, insert the rows, read it back.

    With ``location`` the table is created there (an external table in a folder of this
    run) instead of in the warehouse."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {table} (location_id string, city string, country string) USING parquet{where}")
    rows.select("location_id", "city", "country").write.insertInto(table)
    return spark.table(table)


def location_table_load(spark: SparkSession, base: str) -> DataFrame:
    """The location lookup table created, loaded and read back."""
    return load_location_table(spark, read_table(spark, base, "locations"),
                               location=scratch_path(spark, "location-table"))
