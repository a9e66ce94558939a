"""Operators on texts against plain Python versions, over small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import decontaminate, language_model, licenses, near_copies, packing, passages, shards, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_key string"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n)]


def table(spark, texts):
    """Rows with every column that may clash, null ids and null metadata included."""
    rows = [(i if i >= 0 else None, t, None if i % 3 else "en", "s", None, "x") for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


def odd_texts():
    base = words(120, 1)
    near = base[:60] + ["changed"] + base[61:]
    return [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (3, " ".join(base)), (4, None), (5, ""),
            (6, " \t\n"), (7, "One"), (8, "one"), (-1, "two words"), (9, " ".join(words(90, 2))),
            (10, " ".join(words(30_000, 3))), (11, " ".join(base[:100] + words(60, 4)))]


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, odd_texts()).cache()


def shingle_set(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_copies_match_all_pairs(docs, size, percent):
    rows = [(None if i < 0 else i, shingle_set(t, size)) for i, t in odd_texts()]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            x, y = rows[a][1], rows[b][1]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    lowest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(s), lowest[g]) for (i, s), g in zip(rows, group))
    found = near_copies.similar_groups(docs, size, percent)
    assert Counter(tuple(r)[:3] for r in found.collect()) == want


def test_one_near_copy_of_each_group_stays(docs):
    kept = near_copies.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == [-1, 1, 4, 5, 6, 7, 9, 10, 11]


def test_large_group_of_near_copies_is_connected(spark):
    """A chain of single edits: its ends differ by more than the threshold, its links do not."""
    text, rows = words(150, 5), []
    for i in range(120):
        text = text[:i] + [f"edit{i}"] + text[i + 1:]
        rows.append((i, " ".join(text)))
    found = near_copies.similar_groups(table(spark, rows)).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 120


def test_only_texts_that_may_link_are_compared_whole(spark, monkeypatch):
    """Texts that share a passage meet in many posting lists, but their outlines differ too much."""
    whole, stored = [], near_copies.stored

    def counted(rows, name):
        found = stored(rows, name)
        if name == "whole-sets":
            whole.append(found.count())
        return found

    monkeypatch.setattr(near_copies, "stored", counted)
    passage = words(30, 6)
    texts = [words(90, 100 + k) + passage for k in range(40)]
    texts.append(texts[7][:50] + ["edited"] + texts[7][51:])
    found = near_copies.similar_groups(table(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(40)} | {40: 7}
    assert sum(whole) == 2


@pytest.mark.parametrize("n,m,shared", [(1, 1, 0), (64, 65, 60), (300, 300, 285), (900, 120, 100), (5000, 4700, 4650), (40, 40, 40)])
def test_outlines_never_overstate_a_difference(n, m, shared):
    import numpy as np
    hashes = np.random.default_rng(n).integers(0, 1 << 64, n + m - shared, np.uint64)
    x, y = hashes[:n], hashes[n - shared:]
    least = near_copies.apart(near_copies.outline(x), near_copies.outline(y))
    assert least == near_copies.apart(near_copies.outline(y), near_copies.outline(x))
    assert 0 <= least <= n + m - 2 * shared


def test_packing_is_an_exact_round_trip(docs):
    rows = packing.pack(docs, packing.default_tokenizer(), capacity=64, open_sequences=4).collect()
    plain = Tokenizer.from_file(packing.default_tokenizer())
    want = Counter(tuple([*plain.encode(t or "", add_special_tokens=False).ids, 0]) for _, t in odd_texts())
    by_doc, got = {}, Counter()
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.piece)):
        by_doc.setdefault(r.doc_id, []).append(r)
    for i, own in by_doc.items():
        if i != 3:  # the repeated row
            ids = b"".join(r.ids for r in own)
            got[tuple(int.from_bytes(ids[k:k + 4], "little") for k in range(0, len(ids), 4))] += 1
            assert all(r.length == 64 for r in own[:-1])
    assert sum((want - got).values()) == 2
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64


def test_best_fit_takes_the_tightest_and_closes_the_fullest():
    bins = packing.BestFit(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 2)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert bins.place(9) == (2, 0) and bins.place(9) == (3, 0) and bins.n_open == 2


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.randint(0, 900) if i % 3 else "same text") for i in range(3000)] + [(-1, None), (5, "again")]
    found = shards.shard_documents(table(spark, rows), 24).collect()
    by = {}
    for r in found:
        by.setdefault(r.shard, []).append(r)
    sizes = [sum(r["size"] for r in own) for own in by.values()]
    assert len(found) == 3002 and sorted(by) == list(range(24)) and max(sizes) - min(sizes) < 2000
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by.values())


def test_decontamination_matches_plain_search(spark):
    item, short = words(40, 7), ["few", "words", "only"]
    rows = [(1, " ".join(words(30, 8) + item[5:25] + words(40, 9))), (2, " ".join(item[:12] + ["no"] + item[13:25])),
            (3, "A few words, ONLY!"), (4, None), (5, ""), (6, " ".join(words(600, 10) + item[:13])),
            (1, " ".join(item)), (7, "only few words")]
    bench = spark.createDataFrame([(10, " ".join(item)), (9, " ".join(short)), (8, None), (7, "")], "item_id long, text string")
    sha = lambda *ids: hashlib.sha256(",".join(ids).encode()).hexdigest()
    want = Counter([(1, 90, 20, 1, sha("10"), True), (2, 25, 0, 0, sha(), False), (3, 4, 3, 1, sha("9"), True),
                    (4, 0, 0, 0, sha(), False), (5, 0, 0, 0, sha(), False), (6, 613, 13, 1, sha("10"), False),
                    (1, 40, 40, 1, sha("10"), True), (7, 3, 0, 0, sha(), False)])
    found = decontaminate.decontaminate(table(spark, rows), bench)
    assert Counter(map(tuple, found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect())) == want


def test_proximity_matches_allow_for_inserted_words(spark):
    item = words(13, 11)
    docs = table(spark, [(1, " ".join(words(20, 12) + item[:6] + ["so"] + item[6:]))])
    terms = decontaminate.item_terms(spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    index = decontaminate.build_index(docs, terms)
    rare = terms.where("place IN (0, 12)").select("item", "place", "term", "n_terms")
    assert decontaminate.aligned(index, rare).count() == 0
    assert decontaminate.aligned(index, rare, slack=2).count() >= 1


def test_recurring_passages_are_found_and_cut(spark):
    passage = words(60, 20)
    fuzzy = passage[:30] + ["extra"] + passage[30:]
    whole = " ".join(words(70, 21))
    rows = [(1, " ".join(words(100, 22) + passage + words(50, 23))), (2, " ".join(words(20, 24) + fuzzy + words(300, 25))),
            (3, " ".join(words(200, 26))), (4, None), (5, ""), (6, whole), (7, whole),
            (8, " ".join(words(40, 27) + words(30, 28))), (9, " ".join(words(30, 28) + words(40, 29)))]
    docs = table(spark, rows)
    found = passages.repeated_passages(docs).collect()
    assert {frozenset((r.doc_id, r.source_id)) for r in found} == {frozenset((1, 2)), frozenset((6, 7))}
    (near,) = (r for r in found if r.n_words)
    texts = dict(rows)
    assert near.n_matched == 60
    assert texts[near.source_id].encode()[near.source_from:near.source_to].decode().split()[::59][0] == passage[0]
    left = {r.doc_id: len((r.text or "").split()) for r in passages.without_repeats(docs).collect()}
    assert left.keys() == {1, 2, 3, 4, 5, 6, 8, 9} and left[1] + left[2] in (210 + 320, 150 + 381)


def test_passages_around_unrelated_text_are_found_one_by_one(spark):
    head, foot = words(60, 40), words(60, 41)
    phrase = words(6, 42)
    rows = [(1, " ".join(head + words(200, 43) + foot)), (2, " ".join(head + words(200, 44) + foot)),
            (3, " ".join(words(60, 45) + words(40, 46) + phrase)), (4, " ".join(words(60, 45) + words(40, 47) + phrase))]
    found = passages.repeated_passages(table(spark, rows)).collect()
    texts = {i: t.encode() for i, t in rows}
    assert sorted(texts[r.doc_id][r.from_byte:r.to_byte].decode() for r in found) == sorted(
        " ".join(p) for p in (head, foot, words(60, 45)))


def test_passage_whose_halves_occur_elsewhere_is_found(spark):
    passage = words(60, 50)
    held = [passage[:30], passage[30:], passage, passage]
    texts = [" ".join(words(40, 51 + k) + part + words(40, 61 + k)) for k, part in enumerate(held)]
    keys = [r[0] for r in table(spark, enumerate(texts)).orderBy("doc_id").select(F.xxhash64("text")).collect()]
    extra = 0
    while max(keys[:2]) > min(keys[2:]):  # the halves' texts must come first
        extra += 1
        texts[:2] = [" ".join(words(40, 100 * extra + k) + held[k]) for k in (0, 1)]
        texts[2:] = [" ".join(words(40, 100 * extra + k) + held[k]) for k in (2, 3)]
        keys = [r[0] for r in table(spark, enumerate(texts)).orderBy("doc_id").select(F.xxhash64("text")).collect()]
    found = passages.repeated_passages(table(spark, enumerate(texts))).collect()
    assert [{r.doc_id, r.source_id} for r in found] == [{2, 3}]
    (row,) = found
    assert texts[row.doc_id].encode()[row.from_byte:row.to_byte].decode() == " ".join(passage)


def test_passages_with_scattered_edits_are_found(spark):
    rng, rows = random.Random(7), []
    for k in range(40):
        passage = words(60, 700 + k)
        edited = list(passage)
        for at in rng.sample(range(60), 6):
            edited[at] = f"other{k}x{at}"
        rows += [(2 * k + side, " ".join(words(30, 800 + 2 * k + side) + part + words(30, 900 + 2 * k + side)))
                 for side, part in enumerate((passage, edited))]
    found = {frozenset((r.doc_id, r.source_id)) for r in passages.repeated_passages(table(spark, rows)).collect()}
    assert found <= {frozenset((2 * k, 2 * k + 1)) for k in range(40)} and len(found) >= 39


def test_edited_passages_whose_parts_occur_elsewhere_are_found(spark):
    rng, rows, pairs = random.Random(8), [], set()
    for k in range(60):
        passage = words(60, 2000 + k)
        edited = list(passage)
        for at in rng.sample(range(60), 6):
            edited[at] = f"other{k}x{at}"
        first = len(rows)
        for part in (passage, edited, passage[:30], passage[30:]):
            rows.append((len(rows), " ".join(words(30, 3000 + len(rows)) + part + words(30, 4000 + len(rows)))))
        pairs.add(frozenset((first, first + 1)))
    found = {frozenset((r.doc_id, r.source_id)) for r in passages.repeated_passages(table(spark, rows)).collect()}
    assert found <= pairs and len(found) >= 0.9 * len(pairs)


def test_seeds_of_many_texts_are_linked_in_groups(spark):
    rows = [(7, key, 0, 0, 9) for key in range(40)] + [(8, key, 3, 20, 9) for key in (5, 6)]
    places = spark.createDataFrame(rows, "seed long, text_key long, word int, byte int, size int")
    links = [{(r.text_key, r.source_key) for r in passages._hits(places, 5, previous=True, group_rows=n).collect()}
             for n in (10, 100)]
    assert links[1] == {(k, 0) for k in range(1, 40)} | {(k, k - 1) for k in range(1, 40)}
    assert links[0] == {(k, 0) for k in range(1, 40)} | {(k, k - 4) for k in range(4, 40)} | {(6, 5)}


def test_cut_passages_leave_columns_with_any_name(spark):
    passage = words(60, 90)
    rows = [(k, " ".join(words(30, 91 + k) + passage), "a", "b", "c", "d", "e") for k in range(2)] + [(2, None, *"abcde")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string, spans string, first_id string, copied string, whole string")
    left = passages.without_repeats(docs)
    assert left.columns == docs.columns
    assert sorted(tuple(r)[2:] for r in left.collect()) == [tuple("abcde")] * 3


def test_filters_leave_columns_with_any_name(spark):
    names = ["row_key", "text_key", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "doc"]
    item = " ".join(words(20, 95))
    rows = [(1, item, *names), (2, " ".join(words(40, 96)), *names), (2, " ".join(words(40, 96)), *names), (3, None, *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    for left, ids in ((near_copies.keep_first(docs), [1, 2, 3]), (decontaminate.without_contaminated(docs, benchmark), [2, 2, 3])):
        assert left.columns == docs.columns
        found = left.collect()
        assert sorted(r.doc_id for r in found) == ids and {tuple(r)[2:] for r in found} == {tuple(names)}


def test_chain_keeps_order_and_pays_for_gaps():
    import numpy as np
    a, b = np.array([0, 20, 40, 60]), np.array([0, 500, 40, 60])
    assert passages.chain(a, b, np.array([10, 10, 10, 10]))[0] == [0, 2, 3]


def test_license_notices(spark):
    rows = [(1, "x y " + licenses.NOTICES["MIT"].upper() + " z"), (2, "Released under MIT"), (3, None), (4, ""),
            (5, " ".join(words(5000, 30)) + " " + licenses.NOTICES["GPL-3.0"] + " " + licenses.NOTICES["MIT"])]
    found = licenses.scan(table(spark, rows), licenses.NOTICES).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == {(1, "MIT", 2), (5, "GPL-3.0", 5000), (5, "MIT", 5012)}
    assert licenses.bands_for(0.25) == 33 and 1 - 0.75 ** 33 >= licenses.COLLIDE


def test_license_texts_headers_and_wordings(spark):
    known = licenses.known_licenses()
    whole = {name: texts[-1] for name, texts in known.items()}
    rows = [(k, " ".join(words(50, k)) + "\n" + text) for k, text in enumerate(whole.values())]
    header = "\n".join(" * " + line for line in re.findall(r".{1,60}(?: |$)", known["Apache-2.0"][1]))
    rows += [(100, header), (101, "Released under the MIT License, as is"), (102, "(Licensed under CC BY-NC 4.0)"),
             (103, known["MIT"][-1].replace("Software", "Program", 1))]
    found = [(r.doc_id, r.license) for r in licenses.scan(table(spark, rows), known).orderBy("doc_id").collect()]
    assert found == [*enumerate(whole), (100, "Apache-2.0"), (101, "MIT"), (102, "CC-BY-NC-4.0"), (103, "MIT")]


def test_language_model_probabilities_sum_to_one(spark):
    model = language_model.train(table(spark, [(1, "a b a c"), (2, "a b b"), (3, None), (4, "c a b")]))
    assert (model.n_tokens, model.n_words) == (14, 4)
    follow = spark.createDataFrame([(i, w) for i, w in enumerate(["", "a", "b", "c", "unknown"])], "doc_id long, text string")
    scores = {r.doc_id: r for r in language_model.score(follow, model).collect()}
    assert scores[4].n_known == 1 and scores[1].n_known == 2 and scores[0].n_tokens == 1
    assert all(r.score < 0 for r in scores.values())


def test_language_model_sees_two_words_back(spark):
    model = language_model.train(table(spark, [(k, "a x b" if k % 2 else "c x d") for k in range(40)]))
    right, wrong = language_model.score(table(spark, [(1, "a x b"), (2, "a x d")]), model).orderBy("doc_id").collect()
    assert right.score > wrong.score + 1


def test_grams_of_words_with_equal_low_bits_differ():
    import numpy as np
    word, other = np.array([5, 5 + (1 << 40)], np.uint64), np.array([9, 9], np.uint64)
    for grams in ([word, other], [other, word], [other, word, other]):
        assert len(set(language_model.gram_keys(grams).tolist())) == 2


def test_language_model_beats_single_words_on_held_out_text(spark):
    phrases = [" ".join(words(6, s)) for s in range(20)]
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(phrases, k=12))) for i in range(200)]
    model = language_model.train(table(spark, rows[:150]))
    found = language_model.score(table(spark, rows[150:]), model).collect()
    assert sum(r.score for r in found) > 0.6 * sum(r.base_score for r in found)


def kneser_ney(texts, order):
    """log10 probability of a text by the model of ``texts``, worked out with plain dictionaries."""
    def grams(text):
        w = ["<s>"] * (order - 1) + text.split() + ["</s>"]
        return [tuple(w[k:k + order]) for k in range(len(w) - order + 1)]

    levels = [Counter(g for t in texts for g in grams(t))]
    while len(levels[0]) and len(next(iter(levels[0]))) > 1:
        levels.insert(0, Counter(g[1:] for g in levels[0]))
    off = [[0, *language_model.discounts([list(c.values()).count(k) for k in range(1, 5)])] for c in levels]
    followers = [{} for _ in levels]
    for c, by in zip(levels, followers):
        for g, n in c.items():
            by.setdefault(g[:-1], []).append(n)

    def p(gram):
        k = len(gram) - 1
        shorter = p(gram[1:]) if k else 1 / (len(levels[0]) + 1)
        if gram[:-1] not in followers[k]:
            return shorter
        own, total = levels[k][gram], sum(followers[k][gram[:-1]])
        left = sum(off[k][min(n, 3)] for n in followers[k][gram[:-1]])
        return (max(own - off[k][min(own, 3)], 0) + left * shorter) / total

    return lambda text: sum(math.log10(p(g)) for g in grams(text))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_in_many_buckets_equals_plain_counts(spark, order):
    """Frequent words have several buckets of n-grams here, and others share some."""
    rng, known = random.Random(5), words(60, 6)
    texts = [" ".join(rng.choices(known, [1 / (k + 1) for k in range(60)], k=30)) for _ in range(120)]
    model = language_model.train(table(spark, list(enumerate(texts[:100]))), order, bucket_tokens=200)
    assert len(model.grams) > 10 and (order < 3 or max(model.parts) > 3)
    asked = [*texts[90:], "", "never seen " + texts[0]]
    expected = kneser_ney(texts[:100], order)
    found = {r.doc_id: r.score for r in language_model.score(table(spark, list(enumerate(asked))), model).collect()}
    assert found == {k: pytest.approx(expected(t), rel=1e-6) for k, t in enumerate(asked)}


def test_toxicity_on_held_out_texts(spark):
    """Insults here are made-up words."""
    rng, common = random.Random(4), words(300, 40)
    def text(i):
        own = rng.choices(common, k=80)
        if i % 4 == 0:
            for at in rng.sample(range(80), 4):
                own[at] = rng.choice(["grumpfel", "zwackelig", "snorvelig"])
        return " ".join(own)
    rows = [(i, text(i), int(i % 4 == 0)) for i in range(400)]
    known = spark.createDataFrame(rows[:300] + [(900, None, 1), (901, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(known)
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(
        [r[:2] for r in rows[300:]] + [(901, None), (902, "")], "doc_id long, text string"), model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[300:])
    assert right >= 95 and scores[901] == scores[902] < 0.3


def test_empty_tables(spark):
    none = table(spark, []).where("false")
    assert near_copies.keep_first(none).count() == 0
    assert passages.without_repeats(none).count() == 0 and passages.repeated_passages(none).count() == 0
    assert shards.shard_documents(none, 24).count() == 0
    assert packing.pack(none, packing.default_tokenizer()).count() == 0
    assert licenses.scan(none, licenses.NOTICES).count() == 0
    assert decontaminate.decontaminate(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert language_model.score(none, language_model.train(none)).count() == 0
    assert toxicity.score(none, toxicity.train(none.withColumn("toxic", none.doc_id))).count() == 0


def test_passages_of_long_words_are_cut_between_characters(spark):
    # Made-up words of 40 to 250 three-byte characters, so that 512 bytes end inside a character.
    for size in (40, 170, 250):
        word = lambda k: chr(0x4E00 + k) * size
        shared = " ".join(word(k) for k in range(80))
        texts = [f"{word(100 + k)} {shared} {word(200 + k)}" for k in range(3)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        kept = [bytes(r[0]).decode() for r in passages.without_repeats(docs).select(F.col("text").cast("binary")).collect()]
        assert sum(t in texts for t in kept) == 1 and len(kept) == 3
        whole = {word(k) for k in range(300)}
        assert all(w in whole for t in kept for w in t.split())
        assert all(len(t.split()) <= 34 for t in kept if t not in texts)
