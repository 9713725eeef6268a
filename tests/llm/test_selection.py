"""Passages of a benchmark, draws by likeness to a target and filter audits against brute force.

All texts are made up for these tests.
"""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest

from reelstat.llm import contamination, filter_audit, resampling
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", "  ", "one", "Ü é ß 漢字", "x" * 60_000, "#$% 100% A|B", "a-b_c a b c", "A B C D E F G H I J K L"]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts(n, seed=3):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefghABÉ1", k=pick.randint(1, 6))) for _ in range(60)]
    return ODD + [pick.choice([" ", "  ", ", ", "\n"]).join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(n)]


def _hits(texts, items, size):
    windows = {}
    for item, text in items:
        words = WORD.findall(_lower(text))
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    found = []
    for text in texts:
        words, hit, ids = WORD.findall(_lower(text)), set(), set()
        for length in {*map(len, windows)}:
            for i in range(len(words) - length + 1):
                if tuple(words[i:i + length]) in windows:
                    hit |= {*range(i, i + length)}
                    ids |= windows[tuple(words[i:i + length])]
        found.append((len(words), len(hit), sorted(str(i) for i in ids if i is not None), hit))
    return found


@pytest.mark.parametrize("block, part", [(100_000, 5_000), (40, 7)])
def test_passages_equal_a_search_for_every_window(spark, monkeypatch, block, part):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block)
    monkeypatch.setattr(contamination, "PART_WORDS", part)
    pick = random.Random(4)
    items = [(i, " ".join(pick.choices("pqrst", k=pick.randint(5, 30)))) for i in range(12)]
    items += [(12, None), (13, ""), (14, "漢字"), (None, "p q r s t p"), (3, items[5][1]), (20, items[5][1]), (20, items[5][1])]
    texts = _texts(30)
    for i in range(9, len(texts), 2):  # whole items, pieces of them and chance runs of their words
        words = pick.choice([x for _, x in items if x]).upper().split()
        cut = pick.randint(0, 3)
        texts[i] += " - " + ",  ".join(words[cut:]) + ". " + " ".join(pick.choices("pqrst", k=40))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination.find_passages(docs, benchmark, words=6).collect()}
    assert len(got) == len(texts)
    for i, (n, n_hit, ids, hit) in enumerate(_hits(texts, items, 6)):
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (n, n_hit, ids)
        inside = {k for k, m in enumerate(WORD.finditer(_lower(texts[i])))
                  if any(p.start <= m.start() and m.end() <= p.end for p in got[i].passages)}
        assert inside == hit


def test_passages_of_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination.find_passages(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in contamination.find_passages(docs, items.limit(0)).collect()] == [0, 0, 0]
    assert sorted((r.n_hit, r.n_words) for r in contamination.find_passages(docs, items).collect()) == [(0, 0), (0, 0), (2, 2)]


def _draw(docs, target, percent, least, longest, buckets):
    def features(text):
        words = WORD.findall(_lower(text))
        return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)

    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    source = Counter(bucket(f) for _, text in docs for f in features(text)[0])
    aim = Counter(bucket(f) for text in target for f in features(text)[0])
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (source.total() + buckets) / ((source[b] + 1) * (aim.total() + buckets))))
    rows = []
    for i, text in docs:
        grams, n = features(text)
        weight = sum(gain(bucket(f)) for f in grams)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = place
    return {tuple(r[:5]) for r in rows}


@pytest.mark.parametrize("longest, table", [(1, 100_000), (3, 50)])
def test_draw_equals_a_plain_computation(spark, monkeypatch, longest, table):
    monkeypatch.setattr(resampling, "TABLE_GRAMS", table)
    docs, target = list(enumerate(_texts(120))), _texts(9, seed=8)
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.draw_like_target(frame, aim, 30, 10, longest, 97)
    assert {tuple(r) for r in got.collect()} == _draw(docs, target, 30, 10, longest, 97)


def test_equal_hashes_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(resampling, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"a", b"b", b"a", b"cc", b"b", b"b", b""]
    table = resampling.GramTable(grams, 1000)
    assert [table.counts[s] for s in table.slots] == [2, 3, 2, 1, 3, 3, 1]
    assert [table.buckets[s] for s in table.slots] == [zlib.crc32(g) % 1000 for g in grams]


def test_draws_from_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    target = docs.select("text")
    assert resampling.draw_like_target(docs.limit(0), target).count() == 0
    got = resampling.draw_like_target(docs, target.limit(0), percent=100, least_words=1).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3]
    assert [tuple(r) for r in got if r.doc_id == 2][0][1:3] == (0, 0)


def _audit(rows):
    failed = []
    for i, part, text, good, toxic in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed.append({f for f, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(j < i and (t or "") == text for j, _, t, *_ in rows)}.items() if fails})
    result = set()
    for part in {r[1] for r in rows}:
        own = [(f, r[3], r[4]) for f, r in zip(failed, rows, strict=True) if r[1] == part]
        steps = []
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                steps.append((part, "".join(order), step, len(left), len(gone), sum(name in x[0] for x in own) - len(gone),
                              sum(x[0] == {name} for x in own), sum(x[1] == 1 for x in gone), sum(x[2] == 1 for x in gone)))
        fair = Counter()
        for s in steps:
            fair[s[1][s[2] - 1]] += s[4]
        result |= {(*s, fair[s[1][s[2] - 1]]) for s in steps}
    return result


def test_filter_audit_equals_filtering_in_every_order(spark):
    pick = random.Random(6)
    texts = _texts(60)
    rows = [(i, pick.choice(["", "s", "t"]), pick.choice(texts) if i % 3 else texts[i % len(texts)], pick.choice([0, 1, None]),
             pick.choice([0, 1, None])) for i in range(220)]
    docs = spark.createDataFrame(rows, "doc_id long, part string, text string, quality int, toxic int").repartition(3)
    marked = filter_audit.with_failures(docs).selectExpr("part", "failed", "quality = 1 AS good", "toxic = 1 AS bad")
    got = filter_audit.audit(marked, marks={"good": "good_lost", "bad": "toxic_lost"})
    assert {tuple(r) for r in got.collect()} == _audit(rows)


def test_filter_audit_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (2, "a"), (2, "a"), (None, "b"), (None, "b"), (1, None), (3, "")],
                                 "doc_id long, text string")
    found = sorted((str(r.doc_id), r.failed >> 4) for r in filter_audit.with_failures(docs).collect())
    assert found == [("1", 0), ("2", 0), ("2", 0), ("3", 1), ("None", 0), ("None", 0), ("None", 1)]
    empty = filter_audit.with_failures(docs.limit(0)).selectExpr("'' AS part", "failed")
    assert filter_audit.audit(empty).count() == 0


def test_whole_tables_equal_brute_force(spark):
    from reelstat.llm import queries
    root = f"{data_dir()}/sf0.001"
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    docs = [tuple(r) for r in read("documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read("benchmark").select("item_id", "text").collect()]
    got = {r.doc_id: r for r in queries.benchmark_contamination(spark, root).collect()}
    for (i, _), (n, n_hit, ids, _) in zip(docs, _hits([t for _, t in docs], items, 10), strict=True):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert tuple(got[i]) == (i, n, n_hit, len(ids), digest, n_hit > 0)
    assert {tuple(r) for r in queries.benchmark_like_sample(spark, root).collect()} == _draw(
        docs, [t for _, t in items], 10, 20, 1, 10_000)
    labels = {r.doc_id: (r.quality, r.toxic) for r in read("labels").collect()}
    rows = [(r.doc_id, r.source or "", r.text, *labels.get(r.doc_id, (None, None))) for r in read("documents").collect()]
    assert {tuple(r) for r in queries.filter_interactions(spark, root).collect()} == _audit(rows)
