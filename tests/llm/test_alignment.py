"""Alignment of two tokenizers against a plain version that tokenizes whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kestrel.llm.alignment import Aligner, align_texts, alignment_digest, fragment
from kestrel.llm.store import LARGE_ROWS, stored
from kestrel.sources.tables import read_table
from tests.conftest import data_dir

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string"


def plain_alignment(rows):
    """What the operator returns, found text by text from sets of byte offsets."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True

    def sizes_b(i):
        return 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())

    found, counts = [], Counter()
    for doc, text in rows:
        a, b = [], []
        if text and "▁" not in text:
            at, full = 0, " " + text
            encoded = first.encode(full, add_special_tokens=False)
            for i, token in zip(encoded.ids, encoded.tokens):
                a.append((i, at, at + len(token)))  # one character of a byte-level token is one byte
                at += len(token)
            assert at == len(full.encode())
            at = 0
            for i in second.encode(text):
                b.append((i, at, at + sizes_b(i)))
                at += sizes_b(i)
            assert at == len(full.encode())
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(i) for i, s, e in a if low <= s and e <= high) + "|"
                  + ",".join(str(i) for i, s, e in b if low <= s and e <= high) for low, high in zip([0, *ends], ends)] \
            if len(a) < 400 else None
        links = []
        j = 0
        for i, s, e in a:
            while b[j][2] <= s:
                j += 1
            k = j
            while k < len(b) and b[k][1] < e:
                links.append((i, b[k][0]))
                k += 1
        counts.update(links)
        found.append((doc, len(a), len(b), len(ends), links, groups))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {doc: (n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
                  None if groups is None else hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for doc, n_a, n_b, n_groups, links, groups in found}


def compare(got, rows):
    got, want = {r[0]: tuple(r[1:]) for r in got.collect()}, plain_alignment(rows)
    assert got.keys() == want.keys()
    for doc in want:
        assert got[doc][:6] == want[doc][:6], doc
        assert want[doc][6] is None or got[doc][6] == want[doc][6], doc


@pytest.mark.parametrize("range_bytes", [1 << 16, 300])
def test_documents_match_whole_texts(spark, range_bytes):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    compare(alignment_digest(align_texts(docs, *FILES, range_bytes)), rows)


def test_odd_texts(spark):
    """Invented texts: white space of all kinds, special names, marks, and texts without a space."""
    pieces = ["a", "word", " ", "  ", "\n", "\t ", " ", "　", " x", "é", " ́", "é", "日本語", "🙂", "'s", " 'll",
              "<|endoftext|>", "</s>", "<0x41>", "1234", "...", "\x00", "\x85", "\x1c", "ﬁ"]
    draw = random.Random(3)
    texts = ["", None, " ", "▁", "a ▁ b" * 200, "x", "word", "日本語" * 400]
    texts += ["".join(draw.choices(pieces, k=draw.randint(1, 90))) for _ in range(300)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, SCHEMA)
    for range_bytes, sent_pairs in ((1 << 16, 0), (40, 1_000_000)):
        compare(alignment_digest(align_texts(docs, *FILES, range_bytes, sent_pairs)), rows)


def test_empty_table_repeated_rows_and_other_columns(spark):
    assert alignment_digest(align_texts(spark.createDataFrame([], SCHEMA), *FILES)).count() == 0
    docs = spark.createDataFrame([(None, "same words", 1), (None, "same words", 2)], "doc_id long, text string, start int")
    a, b = alignment_digest(align_texts(docs, *FILES)).collect()
    assert a == b and a.doc_id is None and a.n_links == 2 and a.count_sum == 4


def test_fragments_join_in_any_grouping():
    text = b" one two  three\nfour, five six seven"
    draw = random.Random(1)
    for _ in range(200):
        marks = sorted({0, len(text), *draw.choices(range(len(text)), k=5)})
        parts, closed = [], []
        for low, high in zip(marks, marks[1:]):
            piece, inside = fragment(text[low:high], low)
            parts.append((low, piece))
            closed += [inside] if inside else []
        while len(parts) > 1:
            k = draw.randrange(len(parts) - 1)
            (start, left), (other, right) = parts[k:k + 2]
            piece, between = left.join(start, right, other)
            closed += [between] if between else []
            parts[k:k + 2] = [(start, piece)]
        piece = parts[0][1]
        closed += [(0, piece.head)] + ([(piece.tail_start, piece.tail)] if piece.tail is not None else [])
        assert b"".join(data for _, data in sorted(closed)) == text
        assert all(start == 0 or data.startswith(b" ") for start, data in closed)


def test_groups_end_where_both_tokenizers_do():
    aligner = Aligner(*FILES)
    sound, tokens = aligner.sound_tokens([b" unbelievably", b" x\xe2\x96\x81y", b" it's"])
    found = aligner.align(*tokens)
    assert sound.tolist() == [True, False, True] and found.stats[1].tolist() == [0, 0, 0, 0]
    a, a_counts, b, b_counts = aligner.tokens([b" unbelievably", b" it's"])
    assert found.stats[[0, 2], :2].tolist() == [*map(list, zip(a_counts, b_counts))]
    text = found.text.tobytes().decode()
    assert [int(t) for g in text.split(";")[:-1] for t in g.split("|")[0].split(",")] == a.tolist()
    assert [int(t) for g in text.split(";")[:-1] for t in g.split("|")[1].split(",")] == b.tolist()


def test_large_rows_are_written_in_small_groups(spark):
    rows = spark.createDataFrame([(bytearray(os.urandom(1 << 20)),) for _ in range(48)], "data binary").coalesce(1)  # made-up bytes
    groups = []
    for file in stored(rows, "large-rows", LARGE_ROWS).inputFiles():
        about = pq.ParquetFile(file.removeprefix("file://")).metadata
        groups += [about.row_group(k).num_rows for k in range(about.num_row_groups)]
    assert sum(groups) == 48 and max(groups) <= 20
