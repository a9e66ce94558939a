"""Archives and embedding groups against plain Python versions, over small rows made up for the tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import vectors, warc


def test_archives_round_trip_in_chunks(spark, tmp_path):
    bodies = ["", None, "short", "é" * 5000, "a\r\n\r\nWARC/1.1\r\n" * 3]
    rows = [(str(i), f"http://x.example/{i}", "response", None, b, hashlib.sha256((b or "").encode()).hexdigest())
            for i, b in enumerate(bodies)]
    records = spark.createDataFrame(rows, "record_id string, target_uri string, record_type string, refers_to string, "
                                          "html string, payload_digest string")
    chunks = warc.to_chunks(records, F.col("html"), chunk_bytes=1000)
    assert chunks.where("record_id = '3'").count() == 10
    found = warc.read_archives(spark, warc.write_archives(chunks, str(tmp_path))).orderBy("record_id", "chunk_no").collect()
    for i, body in enumerate(bodies):
        own = [r for r in found if r.record_id == str(i)]
        assert b"".join(r.data for r in own) == (body or "").encode()
        assert own[-1].last and own[-1].payload_digest == rows[i][5]


def test_equal_pages_revisit_the_first(spark, tmp_path):
    long, short = "x" * 100, "y" * 99
    pages = [(5, "u", long), (3, "u", long), (None, "u", long), (3, "u", long), (1, None, short), (2, "u", short),
             (7, "u", None), (8, "u", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.archive_pages(spark, str(tmp_path)).collect()}
    assert found == {(5, "revisit", 3, 100), (3, "response", None, 100), (None, "revisit", 3, 100), (1, "response", None, 99),
                     (2, "response", None, 99), (7, "response", None, 0), (8, "response", None, 0)}


def test_decoder_finds_the_nearest_lattice_point():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 8)) * 2
    cells, _ = vectors.nearest_cells(x)
    assert ((cells % 2 == cells[:, :1] % 2).all(axis=1) & (cells.sum(axis=1) % 4 == 0)).all()
    assert (((cells / 2 - x) ** 2).sum(axis=1) <= 1 + 1e-9).all()


def test_near_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * 0.05).tolist(), i % 60 % 2) for i in range(300)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(50)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, rows[0][1], None), (2004, [None, 1.0], 0),
           (2005, [], 1)]
    found = {r.vec_id: r for r in vectors.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    want = near.sum(axis=1) - 1
    got = np.array([found[r[0]].n_links for r in rows])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum()
    assert all(found[i].component_id == i and found[i].kept and not found[i].n_links for i, *_ in odd)
    assert found[1049].component_id == 0 and not found[1049].kept
