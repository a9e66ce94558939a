"""Find benchmark passages in a corpus with a distributed positional inverted index.

The index holds a posting (text, position, term) for each corpus word that some benchmark
item contains.  A window of an item is looked up from its rarest terms: their postings, each
shifted by the term's place in the item, must agree on one alignment.  Only texts with such
an alignment are read again, to compare whole windows word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.store import stored
from kestrel.sources.tables import read_table

WINDOW_WORDS = 13
#: Terms of a window, from the rarest on, whose postings must agree.
RAREST = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII other than digits and lower-case letters, once A-Z are lower-cased.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Words of a text; an empty entry may stand at either end, none for null."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BREAKS)


def count_words(words: Column) -> Column:
    """Entries of ``split_words`` that are not empty."""
    last = (F.size(words) > 1) & (F.element_at(words, -1) == "")
    return F.size(words) - (F.element_at(words, 1) == "").cast("int") - last.cast("int")


def text_key(text: Column) -> Column:
    """Equal texts share their postings and results."""
    return F.xxhash64(text)


def item_terms(benchmark: DataFrame) -> DataFrame:
    """(item_id, place, term, n_terms) of each item; items without words have no rows."""
    words = F.filter(split_words(F.col("text")), lambda w: w != "")
    return benchmark.select("item_id", words.alias("words")).distinct().select(
        F.xxhash64("item_id", "words").alias("item"), "item_id", F.size("words").alias("n_terms"),
        F.posexplode("words").alias("place", "term"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (text_key, position, term, n_words) of ``docs`` (text) for the given terms.

    Position 0 of each text is kept whatever its term, as null, to carry the number of words.
    """
    words = docs.select(text_key(F.col("text")).alias("text_key"), split_words(F.col("text")).alias("words"))
    postings = words.select("text_key", count_words(F.col("words")).alias("n_words"),
                            F.posexplode("words").alias("position", "word"))
    known = terms.select("term").distinct()
    return stored(postings.join(known, F.col("word") == F.col("term"), "left")
                  .where("term IS NOT NULL OR position = 0")
                  .select("text_key", "position", "term", "n_words"), "postings")


def rare_terms(index: DataFrame, terms: DataFrame) -> DataFrame:
    """(item, place, term, n_terms): the RAREST terms of every window that can occur at all."""
    counts = index.where("term IS NOT NULL").groupBy("term").agg(F.count("*").alias("n"))
    counted = terms.join(counts, "term", "left").fillna(0, ["n"])
    last = F.greatest(F.lit(0), F.col("n_terms") - WINDOW_WORDS)
    first = F.greatest(F.lit(0), F.col("place") - (WINDOW_WORDS - 1))
    members = counted.where(first <= last).select(
        "item", "place", "term", "n_terms", "n", F.explode(F.sequence(first, F.least(last, F.col("place")))).alias("start"))
    window = Window.partitionBy("item", "start")
    return stored(members.withColumn("rank", F.row_number().over(window.orderBy("n", "place")))
                  .withColumn("least", F.min("n").over(window)).where(f"rank <= {RAREST} AND least > 0")
                  .select("item", "place", "term", "n_terms").distinct(), "rare-terms")


def aligned(index: DataFrame, rare: DataFrame, slack: int = 0) -> DataFrame:
    """(text_key, item, shift): where two rare terms of an item, or its only one, stand together.

    ``shift`` is the text's position less the term's place.  With ``slack`` 0 all terms must
    have the same; otherwise shifts may differ by up to ``slack`` words: a proximity match,
    given with its lowest shift.
    """
    shifted = index.where("term IS NOT NULL").join(rare, "term").select(
        "text_key", "item", "place", "n_terms", (F.col("position") - F.col("place")).alias("shift"))
    keys = ["text_key", "item", "shift"]
    if slack:
        band = F.floor(F.col("shift") / (slack + 1))
        shifted = shifted.select("*", F.explode(F.array(band, band - 1)).alias("band"))
        keys[2] = "band"
    found = shifted.groupBy(*keys).agg(F.min("place").alias("low"), F.max("place").alias("high"),
                                       F.first("n_terms").alias("n_terms"), F.min("shift").alias("lowest"))
    return (found.where("low < high OR n_terms = 1")
            .select("text_key", "item", F.col("lowest").alias("shift")).distinct())


def exact_windows(docs: DataFrame, terms: DataFrame, places: DataFrame) -> DataFrame:
    """Whole windows of items that texts hold at aligned places: (text_key, item_id, position, length)."""
    items = terms.groupBy("item", "item_id").agg(F.array_sort(F.collect_list(F.struct("place", "term"))).alias("t"))
    items = items.select("item", "item_id", F.col("t.term").alias("item_words"))
    found = stored(places, "aligned")
    texts = (docs.select(text_key(F.col("text")).alias("text_key"), "text")
             .join(found.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
             .select("text_key", split_words(F.col("text")).alias("words")))
    length = F.least(F.lit(WINDOW_WORDS), F.size("item_words"))
    windows = found.join(items, "item").select(
        "text_key", "item_id", "item_words", "shift", length.alias("length"),
        F.explode(F.sequence(F.lit(0), F.size("item_words") - length)).alias("start"))
    return (windows.withColumn("position", F.col("shift") + F.col("start")).where("position >= 0")
            .join(texts, "text_key")
            .where(F.slice("words", F.col("position") + 1, F.col("length"))
                   == F.slice("item_words", F.col("start") + 1, F.col("length")))
            .select("text_key", "item_id", "position", "length"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, share: int = 20) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) with what it has from ``benchmark`` (item_id, text).

    Adds text_key, n_words, n_hit (words inside an occurrence of a window of 13 words, or of a
    whole shorter item), n_items, items_sha256 and contaminated: a hit, and at least one word
    in ``share``.  Null texts have no words.  Null item ids count as items without a name.
    Columns of ``docs`` with these names are replaced.
    """
    added = ["text_key", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    terms = stored(item_terms(benchmark), "items")
    index = build_index(docs, terms)
    hits = stored(exact_windows(docs, terms, aligned(index, rare_terms(index, terms))), "hits")
    covered = (hits.select("text_key", F.explode(F.sequence("position", F.expr("position + length - 1"))).alias("p"))
               .distinct().groupBy("text_key").agg(F.count("*").alias("n_hit")))
    items = hits.groupBy("text_key").agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    found = covered.join(items, "text_key").select(
        "text_key", "n_hit", F.size("ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("ids")), 256).alias("items_sha256"))
    lengths = index.where("position = 0").select("text_key", F.col("n_words").cast("long")).distinct()
    keyed = docs.drop(*added).withColumn("text_key", text_key(F.col("text")))
    return (keyed.join(lengths.join(found, "text_key", "left"), "text_key", "left")
            .fillna(0, ["n_words", "n_hit", "n_items"])
            .withColumn("items_sha256", F.coalesce("items_sha256", F.sha2(F.lit(""), 256)))
            .withColumn("contaminated", F.expr(f"n_hit > 0 AND {share} * n_hit >= n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, share: int = 20) -> DataFrame:
    """``docs`` without the contaminated rows; all columns stay as they are, whatever their names.

    Null and empty texts are clean.
    """
    rows = docs.select("text", F.struct(*docs.columns).alias("doc"))
    return decontaminate(rows, benchmark, share).where("NOT contaminated").select("doc.*")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of each row of ``documents`` comes from ``benchmark``."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return decontaminate(docs, read_table(spark, base, "benchmark")).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
