"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import decontaminate, near_copies, packing, passages, toxicity
from kestrel.llm.store import stored
from kestrel.sources.tables import read_table

#: A document goes if it is toxic with this probability or more.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that are probably not toxic, judged by a classifier fitted on ``labels``."""
    model = toxicity.train_on(docs, read_table(spark, base, "labels"))
    return toxicity.keep_clean(docs, model, TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8."""
    return near_copies.keep_first(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds too."""
    return passages.without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents of which less than a twentieth comes from ``benchmark``."""
    return decontaminate.without_contaminated(docs, read_table(spark, base, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads the table that the one before wrote."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
