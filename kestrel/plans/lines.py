"""Jobs over landed text lines of the socket streams: parsing, filtering, routing,
running aggregates per key, word counts, flush counters, graph counts and windows.

Every job reads ``stream_lines`` rows of one source.  Arrival order is
``(arrival_time, line_id)``.  Running results along arrival order use the bucketed
operators of :mod:`kestrel.operators.ordered`, so neither a busy key nor the keyless
global order is confined to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import (WORD_PATTERN, decimal_or_null, field, integer_or_null,
                                    is_decimal, is_numeric_text, split_dropping_trailing_empty,
                                    trim_ctl)
from kestrel.operators.ordered import running_aggregates, time_bucket
from kestrel.operators.sessions import gap_sessions
from kestrel.sources.producer import is_json_object, json_type, parsed_once
from kestrel.sources.tables import stream_source

ARRIVAL = ["arrival_time", "line_id"]
# Seconds per bucket for running results along arrival time.
ARRIVAL_BUCKET_SECONDS = 60


def arrival_bucket() -> Column:
    return time_bucket("arrival_time", ARRIVAL_BUCKET_SECONDS)


# --- specialties -----------------------------------------------------------------

def split_head_rest(lines: DataFrame, sep: str = "") -> DataFrame:
    """Split each line at its first space into head and rest (rest empty when there is
    no space) and join them back with ``sep``."""
    line = F.col("line")
    pos = F.instr(line, " ")
    head = F.when(pos > 0, F.substring(line, F.lit(1), pos - 1)).otherwise(line)
    rest = F.when(pos > 0, F.substring(line, pos + 1, F.lit(1 << 30))).otherwise(F.lit(""))
    return lines.select("line_id", head.alias("head"), rest.alias("rest")) \
                .withColumn("out_line", F.concat(F.col("head"), F.lit(sep), F.col("rest")))


def specialties_export(spark: SparkSession, base: str, sep: str = "") -> DataFrame:
    """Specialty lines split at the first space and rejoined with a separator."""
    return split_head_rest(stream_source(spark, base, "specialties"), sep)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one column as a text folder, replacing earlier output."""
    df.select(column).write.mode("overwrite").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def tag_occurrences(lines: DataFrame) -> DataFrame:
    """Tab-separated tags of the second comma field, trimmed, empty ones dropped, with
    their 1-based position in the line."""
    tags = F.split(F.get(F.split(F.col("line"), ","), 1), "\t")
    tags = F.filter(F.transform(tags, lambda x: trim_ctl(x)), lambda x: x != "")
    return lines.select(*ARRIVAL, F.posexplode(tags).alias("_pos", "tag")) \
                .select(*ARRIVAL, (F.col("_pos") + 1).cast("int").alias("position"), "tag")


def running_tag_count(spark: SparkSession, base: str) -> DataFrame:
    """Running count per specialty tag in arrival order."""
    occ = tag_occurrences(stream_source(spark, base, "specialties"))
    out = running_aggregates(occ, by=["tag"], order=[*ARRIVAL, "position"], bucket=arrival_bucket(),
                             measures={"running_count": ("count", F.lit(1))})
    return out.select("line_id", "position", "tag", F.col("running_count").cast("bigint"))


# --- notes -----------------------------------------------------------------------

def non_numeric(lines: DataFrame) -> DataFrame:
    """Lines that do not parse as a number once trimmed and are longer than three
    characters (untrimmed)."""
    return lines.where(~is_numeric_text("line") & (F.length("line") > 3)).select("line_id", "line")


def non_numeric_lines(spark: SparkSession, base: str) -> DataFrame:
    """Note lines that are not numbers and are longer than three characters."""
    return non_numeric(stream_source(spark, base, "notes"))


def normalize_text_lines(spark: SparkSession, base: str) -> DataFrame:
    """The kept note lines trimmed and lower-cased."""
    kept = non_numeric(stream_source(spark, base, "notes"))
    return kept.select("line_id", F.lower(trim_ctl("line")).alias("text"))


def route_of(lines: DataFrame) -> DataFrame:
    """'Awords' for lines starting with a lower-case 'a', else 'Others'."""
    route = F.when(F.col("line").startswith("a"), F.lit("Awords")).otherwise(F.lit("Others"))
    return lines.select("line_id", "line", route.alias("route"))


def route_lines(spark: SparkSession, base: str) -> DataFrame:
    """Note lines routed to the 'Awords' or 'Others' side output."""
    return route_of(stream_source(spark, base, "notes")).select("line_id", "route")


def write_routes(routed: DataFrame, path: str) -> None:
    """Each route's lines in its own folder (``route=Awords``, ``route=Others``)."""
    routed.select("route", "line").write.mode("overwrite").partitionBy("route").text(path)


def words_of(lines: DataFrame) -> DataFrame:
    """One row per word: maximal runs of Unicode letters and digits, lower-cased."""
    return lines.select(F.explode(F.regexp_extract_all("line", F.lit(WORD_PATTERN), 0)).alias("w")) \
                .select(F.lower("w").alias("word"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word counts over all note lines."""
    return words_of(stream_source(spark, base, "notes")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# --- key/value measurements ------------------------------------------------------

def key_values(lines: DataFrame) -> DataFrame:
    """``key value`` lines parsed at single spaces, both trimmed; lines without a
    numeric second field are dropped."""
    parts = F.split(F.col("line"), " ")
    key = trim_ctl(F.get(parts, 0))
    value = decimal_or_null(trim_ctl(F.get(parts, 1)))
    return lines.select(*ARRIVAL, "source", key.alias("key"), value.alias("value")) \
                .where(F.col("value").isNotNull())


def running_min(spark: SparkSession, base: str) -> DataFrame:
    """Running minimum, maximum and sum of produced values per key in arrival order."""
    kv = key_values(stream_source(spark, base, "produced"))
    out = running_aggregates(kv, by=["key"], order=ARRIVAL, bucket=arrival_bucket(),
                             measures={"running_min": ("min", F.col("value")),
                                       "running_max": ("max", F.col("value")),
                                       "running_sum": ("sum", F.col("value"))})
    return out.select("line_id", "key", "value", "running_min", "running_max", "running_sum")


def connect_map(spark: SparkSession, base: str) -> DataFrame:
    """Hours and produced lines, each parsed its own way, as one key/value stream."""
    hours = key_values(stream_source(spark, base, "hours"))
    produced = key_values(stream_source(spark, base, "produced"))
    return hours.unionByName(produced).select("line_id", "source", "key", "value")


def window_cogroup_ratio(spark: SparkSession, base: str, size: str = "30 seconds") -> DataFrame:
    """Units produced per hour worked, per team and processing-time window, from the two
    streams tagged and grouped once (a co-group without a join)."""
    both = key_values(stream_source(spark, base, "hours")).unionByName(
        key_values(stream_source(spark, base, "produced")))
    g = both.groupBy(F.window("arrival_time", size).start.alias("window_start"), "key").agg(
        F.coalesce(F.sum(F.when(F.col("source") == "hours", F.col("value"))), F.lit(0.0)).alias("hours"),
        F.coalesce(F.sum(F.when(F.col("source") == "produced", F.col("value"))), F.lit(0.0)).alias("produced"))
    ratio = F.when(F.col("hours") != 0, F.col("produced") / F.col("hours"))
    return g.select("window_start", "key", "hours", "produced", ratio.alias("ratio"))


# --- courses ---------------------------------------------------------------------

def course_rows(lines: DataFrame) -> DataFrame:
    """Course lines: at least three comma fields (trailing empty ones dropped), length
    the second as a decimal number, category the third; other lines are dropped."""
    f = split_dropping_trailing_empty(F.col("line"), ",")
    length = decimal_or_null(trim_ctl(field(f, 1)))
    category = trim_ctl(field(f, 2))
    return lines.select(*ARRIVAL, category.alias("category"), length.alias("length"),
                        F.size(f).alias("_n")) \
                .where((F.col("_n") >= 3) & F.col("length").isNotNull()).drop("_n")


def running_average(spark: SparkSession, base: str) -> DataFrame:
    """Running average course length per category in arrival order."""
    c = course_rows(stream_source(spark, base, "courses"))
    out = running_aggregates(c, by=["category"], order=ARRIVAL, bucket=arrival_bucket(),
                             measures={"_s": ("sum", F.col("length")), "_n": ("count", F.col("length"))})
    return out.select("line_id", "category", "length", (F.col("_s") / F.col("_n")).alias("running_average"))


def group_average(spark: SparkSession, base: str) -> DataFrame:
    """Final mean course length per category."""
    c = course_rows(stream_source(spark, base, "courses"))
    return c.groupBy("category").agg(F.count(F.lit(1)).alias("courses"), F.avg("length").alias("average_length"))


# --- number lists ----------------------------------------------------------------

def number_lists(lines: DataFrame) -> DataFrame:
    """Lines of space-separated decimal numbers with their sum and product (from 1);
    a line with any other piece is dropped."""
    pieces = F.split(F.col("line"), " ")
    ok = F.forall(pieces, lambda x: is_decimal(x))
    nums = F.transform(pieces, lambda x: x.cast("double"))
    total = F.aggregate(nums, F.lit(0.0), lambda a, x: a + x)
    product = F.aggregate(nums, F.lit(1.0), lambda a, x: a * x)
    return lines.where(ok).select(*ARRIVAL, "line", total.alias("sum"), product.alias("product"))


def union_sum_product(spark: SparkSession, base: str) -> DataFrame:
    """Each number line as a 'Sum' row and a 'Product' row, the two streams unioned."""
    n = number_lists(stream_source(spark, base, "numbers"))
    sums = n.select("line_id", F.lit("Sum").alias("label"), "line", F.col("sum").alias("value"))
    prods = n.select("line_id", F.lit("Product").alias("label"), "line", F.col("product").alias("value"))
    return sums.unionByName(prods)


def window_join_sum_product(spark: SparkSession, base: str, size: str = "30 seconds") -> DataFrame:
    """The sum stream joined with the product stream on line text within processing-time
    windows; identical lines of one window pair with each other."""
    n = number_lists(stream_source(spark, base, "numbers")).withColumn(
        "window_start", F.window("arrival_time", size).start)
    sums = n.select("window_start", "line", "sum")
    prods = n.select("window_start", "line", "product")
    return sums.join(prods, ["window_start", "line"]).select("window_start", "line", "sum", "product")


# --- graph -----------------------------------------------------------------------

def graph_counts(spark: SparkSession, base: str) -> DataFrame:
    """Vertex and edge counts of a graph loaded from pipe- and comma-separated lines,
    invalid lines skipped and counted."""
    v = stream_source(spark, base, "vertices").select(F.split("line", r"\|", -1).alias("f"))
    e = stream_source(spark, base, "edges").select(F.split("line", ",", -1).alias("f"))
    v_id = integer_or_null(F.get(F.col("f"), 0))
    v_ok = (F.size("f") == 3) & v_id.isNotNull() & integer_or_null(F.get(F.col("f"), 2), "int").isNotNull()
    e_ok = ((F.size("f") == 3) & integer_or_null(F.get(F.col("f"), 0)).isNotNull()
            & integer_or_null(F.get(F.col("f"), 1)).isNotNull()
            & integer_or_null(F.get(F.col("f"), 2), "int").isNotNull())
    vs = v.select(F.lit(1).alias("_v"), F.when(v_ok, v_id).alias("id"), v_ok.alias("ok"))
    es = e.select(F.lit(0).alias("_v"), F.lit(None).cast("bigint").alias("id"), e_ok.alias("ok"))
    both = vs.unionByName(es)
    return both.agg(
        F.count_if((F.col("_v") == 1) & F.col("ok")).alias("vertex_rows"),
        F.count_distinct("id").alias("distinct_vertex_ids"),
        F.count_if((F.col("_v") == 0) & F.col("ok")).alias("edge_rows"),
        F.count_if(~F.col("ok")).alias("invalid_lines"))


# --- flush counters --------------------------------------------------------------

FLUSH_MARKER = "print"


def flush_segments(lines: DataFrame) -> DataFrame:
    """Word lines and flush markers in global arrival order with their segment number.

    A marker closes segment ``m`` where ``m`` counts the markers up to it; a word
    belongs to the segment the next marker closes.  The running count is bucketed along
    arrival time, so the global order needs no single task.
    """
    norm = F.lower(trim_ctl("line"))
    d = lines.select(*ARRIVAL, norm.alias("word"), (norm == FLUSH_MARKER).alias("is_marker"))
    d = running_aggregates(d, by=[], order=ARRIVAL, bucket=arrival_bucket(),
                           measures={"_m": ("sum", F.col("is_marker").cast("int"))})
    seg = F.when(F.col("is_marker"), F.col("_m")).otherwise(F.col("_m") + 1)
    return d.select(*ARRIVAL, "word", "is_marker", seg.alias("segment"))


def _markers(seg: DataFrame) -> DataFrame:
    return seg.where("is_marker").select(F.col("line_id").alias("marker_line_id"), "segment")


def flush_total(spark: SparkSession, base: str) -> DataFrame:
    """Per flush marker, the number of word lines since the previous marker."""
    seg = flush_segments(stream_source(spark, base, "words"))
    counts = seg.where(~F.col("is_marker")).groupBy("segment").agg(F.count(F.lit(1)).alias("words"))
    return _markers(seg).join(counts, "segment", "left") \
                        .select("marker_line_id", F.coalesce("words", F.lit(0)).cast("bigint").alias("words"))


def flush_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Per flush marker, the segment's distinct words in first-seen order."""
    seg = flush_segments(stream_source(spark, base, "words"))
    first = (seg.where(~F.col("is_marker")).groupBy("segment", "word")
                .agg(F.min(F.struct(*ARRIVAL)).alias("_first")))
    arr = first.groupBy("segment").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_first", "word"))), lambda x: x["word"]).alias("words"))
    return _markers(seg).join(arr, "segment", "left").select(
        "marker_line_id", F.coalesce("words", F.array().cast("array<string>")).alias("words"))


def flush_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per flush marker, the segment's word-to-count map."""
    seg = flush_segments(stream_source(spark, base, "words"))
    per_word = seg.where(~F.col("is_marker")).groupBy("segment", "word").agg(F.count(F.lit(1)).alias("n"))
    maps = per_word.groupBy("segment").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("counts"))
    return _markers(seg).join(maps, "segment", "left").select(
        "marker_line_id", F.coalesce("counts", F.create_map().cast("map<string,bigint>")).alias("counts"))


# --- signups ---------------------------------------------------------------------

def parse_signup_lines(lines: DataFrame) -> DataFrame:
    """Signup lines as (course, country, epoch_s) with status 'ok', or 'rejected' with
    nulls: exactly three comma fields after dropping trailing empty ones, the third an
    integer."""
    f = split_dropping_trailing_empty(F.col("line"), ",")
    epoch = integer_or_null(trim_ctl(field(f, 2)))
    ok = (F.size(f) == 3) & epoch.isNotNull()
    return lines.select("line_id",
                        F.when(ok, trim_ctl(field(f, 0))).alias("course"),
                        F.when(ok, trim_ctl(field(f, 1))).alias("country"),
                        F.when(ok, epoch).alias("epoch_s"),
                        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
                        "line")


def parse_signups(spark: SparkSession, base: str) -> DataFrame:
    """Parsed signup lines with malformed lines marked rejected."""
    return parse_signup_lines(stream_source(spark, base, "signups")).drop("line")


def signup_rejects(parsed: DataFrame, fail_fast: bool = False) -> DataFrame:
    """The rejected lines for a rejects table; with ``fail_fast`` the first one raises."""
    rejects = parsed.where(F.col("status") == "rejected").select("line_id", "line")
    if fail_fast:
        first = rejects.limit(1).collect()
        if first:
            raise ValueError(f"malformed signup line {first[0].line_id}: {first[0].line!r}")
    return rejects


def signup_rejects_table(spark: SparkSession, base: str) -> DataFrame:
    """The rejects table of the signup parser: malformed lines with their text."""
    return signup_rejects(parse_signup_lines(stream_source(spark, base, "signups")))


def signup_countries(lines: DataFrame) -> DataFrame:
    """Signup lines with a comma: course and country, the first two comma fields, trimmed."""
    f = F.split(F.col("line"), ",")
    return lines.where(F.instr("line", ",") > 0).select(
        *ARRIVAL, trim_ctl(F.get(f, 0)).alias("course"), trim_ctl(F.get(f, 1)).alias("country"))


def global_tumbling_count(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    """Signups per processing-time window, labelled with the window's first country."""
    s = signup_countries(stream_source(spark, base, "signups"))
    return s.groupBy(F.window("arrival_time", size).start.alias("window_start")).agg(
        F.min_by("country", F.struct(*ARRIVAL)).alias("country"), F.count(F.lit(1)).alias("count")) \
        .select("window_start", "country", "count")


def sliding_country_count(spark: SparkSession, base: str, size: str = "30 seconds",
                          slide: str = "10 seconds") -> DataFrame:
    """Signups per country in sliding processing-time windows."""
    s = signup_countries(stream_source(spark, base, "signups"))
    w = F.window("arrival_time", size, slide)
    return s.groupBy(w.alias("w"), "country").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "country", "count")


def session_country_count(spark: SparkSession, base: str, gap_seconds: float = 10.0) -> DataFrame:
    """Signups per country in processing-time sessions closed by a gap; rows exactly one
    gap apart stay in one session, which ends one gap after its last row."""
    s = signup_countries(stream_source(spark, base, "signups"))
    sessions = gap_sessions(s, key="country", time="arrival_time", gap_seconds=gap_seconds)
    end = F.col("session_last") + F.make_dt_interval(secs=F.lit(gap_seconds))
    return sessions.select("country", "session_start", end.alias("session_end"), F.col("count").cast("bigint"))


def tumbling_word_count(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    """Identical word lines counted per processing-time window."""
    w = stream_source(spark, base, "words")
    return w.groupBy(F.window("arrival_time", size).start.alias("window_start"), "line").agg(
        F.count(F.lit(1)).alias("count"))


def count_window_histogram(spark: SparkSession, base: str, n: int = 5,
                           country_filter: str = "US") -> DataFrame:
    """For every n consecutive signups, a course-to-count map of those from one country.
    A final window of fewer than n lines is not emitted."""
    s = signup_countries(stream_source(spark, base, "signups"))
    s = running_aggregates(s, by=[], order=ARRIVAL, bucket=arrival_bucket(),
                           measures={"_i": ("count", F.lit(1))})
    s = s.withColumn("window_no", F.floor((F.col("_i") - 1) / n).cast("bigint") + 1)
    chosen = F.when(F.col("country") == F.lit(country_filter), F.col("course"))
    per_course = s.groupBy("window_no", chosen.alias("c")).agg(F.count(F.lit(1)).alias("k"))
    return per_course.groupBy("window_no").agg(
        F.sum("k").alias("_rows"),
        F.map_from_entries(F.collect_list(F.when(F.col("c").isNotNull(), F.struct("c", "k")))).alias("histogram")
    ).where(F.col("_rows") == n).select("window_no", "histogram")


# Times further from the epoch than this many seconds cannot be held as a timestamp.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def signup_event_times(lines: DataFrame, size_seconds: int = 10) -> DataFrame:
    """Signups with event time from the third comma field and the start of its window, both in
    epoch seconds.  Lines are dropped if no timestamp can hold one of them."""
    f = split_dropping_trailing_empty(F.col("line"), ",")
    epoch = integer_or_null(trim_ctl(field(f, 2)))
    inside = lambda c: F.when(c.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), c)
    rows = lines.select(*ARRIVAL, trim_ctl(field(f, 1)).alias("country"), inside(epoch).alias("epoch"), F.size(f).alias("_n"))
    start = inside(F.col("epoch") - F.pmod("epoch", F.lit(size_seconds)))
    return rows.where("_n >= 3").drop("_n").withColumn("start", start).where("start is not null")


def _per_window(signups: DataFrame) -> DataFrame:
    return signups.groupBy(F.timestamp_seconds("start").alias("window_start"), "country").agg(F.count(F.lit(1)).alias("count"))


def event_time_signup_windows(spark: SparkSession, base: str, size_seconds: int = 10) -> DataFrame:
    """Signups per country in event-time windows."""
    return _per_window(signup_event_times(stream_source(spark, base, "signups"), size_seconds))


def late_signups(lines: DataFrame, size_seconds: int = 10) -> DataFrame:
    """Each signup against a zero-delay watermark that follows every row: the greatest
    event time of the lines before it.  ``is_late`` when that watermark has reached the
    end of the line's window."""
    s = running_aggregates(signup_event_times(lines, size_seconds), by=[], order=ARRIVAL, bucket=arrival_bucket(),
                           measures={"watermark": ("max", F.col("epoch"))}, inclusive=False)
    late = F.coalesce(F.col("watermark") >= F.col("start") + size_seconds, F.lit(False))
    return s.select(*ARRIVAL, "country", "epoch", "start", "watermark", late.alias("is_late"))


def late_signup_drop(spark: SparkSession, base: str) -> DataFrame:
    """Event-time signup windows with late rows dropped."""
    marked = late_signups(stream_source(spark, base, "signups"))
    return _per_window(marked.where(~F.col("is_late")))


def dropped_late_signups(spark: SparkSession, base: str) -> DataFrame:
    """The side output of :func:`late_signup_drop`: how many rows were dropped as late."""
    marked = late_signups(stream_source(spark, base, "signups"))
    return marked.agg(F.count_if("is_late").alias("dropped_rows"))


def first_seen_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The first signup per timestamp field value, in arrival order."""
    lines = stream_source(spark, base, "signups")
    p = split_dropping_trailing_empty(F.col("line"), ", ")
    d = lines.select(*ARRIVAL, field(p, 2).alias("ts_key"), field(p, 0).alias("course"),
                     F.size(p).alias("_n")).where(F.col("_n") >= 3)
    first = d.groupBy("ts_key").agg(F.min_by(F.struct("line_id", "course"), F.struct(*ARRIVAL)).alias("f"))
    return first.select("ts_key", F.col("f.line_id").alias("line_id"), F.col("f.course").alias("course"))


# --- posts -----------------------------------------------------------------------

UNKNOWN_LOCATION = "unknown"


def post_locations(lines: DataFrame) -> DataFrame:
    """JSON posts with the author location, 'unknown' when the user or the location is
    absent or null; lines that are not a JSON object are dropped."""
    d = lines.select(*ARRIVAL, parsed_once(F.col("line")).alias("_v")).where(is_json_object(F.col("_v")))
    t = json_type(F.col("_v"), "$.user.location")
    loc = F.when(t == "STRING", F.variant_get(F.col("_v"), "$.user.location", "string")) \
           .when(t.isNull() | (t == "VOID"), F.lit(UNKNOWN_LOCATION)) \
           .otherwise(F.to_json(F.variant_get(F.col("_v"), "$.user.location", "variant")))
    return d.select(*ARRIVAL, loc.alias("location"))


def post_location_windows(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    """Posts per author location per processing-time window."""
    p = post_locations(stream_source(spark, base, "posts"))
    return p.groupBy(F.window("arrival_time", size).start.alias("window_start"), "location").agg(
        F.count(F.lit(1)).alias("count"))

