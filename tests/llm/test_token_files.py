"""Token files against whole texts encoded by the tokenizer itself."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kestrel.llm import word_tokens
from kestrel.llm.token_files import read_tokens, token_file_documents, write_tokens
from kestrel.llm.word_tokens import WordTokens, default_tokenizer
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string"
#: Invented pieces: white space of all kinds, special tokens in two spellings, marks and emoji.
PIECES = ["a", "Word", " ", "\n", "\x0b", " ", "é", "́", "日本", "🙂", "'s", "<|endoftext|>", "<|ENDOFTEXT|>", "12", "…", "\x1c"]


def plain(texts):
    found = Tokenizer.from_file(default_tokenizer()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [x.ids for x in found]


@pytest.mark.parametrize("cached", [1_000_000, 3])
def test_ids_from_words_equal_ids_of_whole_texts(monkeypatch, cached):
    monkeypatch.setattr(word_tokens, "CACHED_WORDS", cached)
    draw, words = random.Random(2), WordTokens(default_tokenizer())
    odd = ["Á\x1cb É x <|ENDOFTEXT|> q", " ΑΣ ΣΑΣ. İi\tx\x0by", "a b\x85c", "<|endoftext|> Hi", "don't I'LL 'S", ""]
    assert words.of(pa.array(odd))[0].tolist() == [i for ids in plain(odd) for i in ids]
    for _ in range(20):
        texts = [None, "", *("".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(40))]
        ids, offsets = words.of(pa.array(texts, pa.string()), end_id=1)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [x + [1] for x in plain(texts)]


def test_documents_come_back_in_order(spark):
    base, at = data_dir("sf0.001"), 0
    rows = sorted(tuple(r) for r in read_table(spark, base, "documents").select("doc_id", "text").collect())
    got = {r.doc_id: r for r in token_file_documents(spark, base).collect()}
    for (doc, _), ids in zip(rows, plain([t for _, t in rows])):
        assert (got[doc].start, got[doc].n_tokens) == (at, len(ids) + 1)
        assert got[doc].ids_crc32 == zlib.crc32(np.array(ids + [1], "<u4").tobytes())
        at += len(ids) + 1
    assert len(got) == len(rows)


@pytest.mark.parametrize("end_id, width", [(1, 2), (70_000, 4)])
def test_odd_rows(spark, end_id, width):
    docs = spark.createDataFrame([(5, None, 0), (None, "b", 0), (5, "a a", 0), (-2, "", 0)], SCHEMA + ", start int")
    index = write_tokens(docs, scratch_path(spark, "tokens"), default_tokenizer(), end_id)
    assert {r.width for r in index.collect()} == {width}
    rows = sorted(read_tokens(index).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, -2, 5, 5]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [x + [end_id] for x in plain(["b", "", None, "a a"])]
    empty = write_tokens(docs.limit(0), scratch_path(spark, "tokens"), default_tokenizer())
    assert read_tokens(empty).count() == 0
