"""kestrel: ride-hailing stream analytics and a catalogue of stream operators on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions:

* ``sources``   readers and writers: log tables, producer files, text lines, CSV, tables.
* ``functions`` column expressions: text trimming and parsing, numbers, JSON, geography.
* ``operators`` reusable relational operators: as-of join, latest-by-key, upsert merge,
                changelog view, distributed running aggregates, windows.
* ``plans``     the jobs themselves, composed from the pieces above.
* ``streaming`` Structured Streaming forms of the jobs.
"""

__all__ = ["session"]
