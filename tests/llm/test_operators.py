"""The corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for these tests.
"""

import collections
import glob
import gzip
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

import corpus_pipeline
from reelstat.llm import (
    archive, fingerprints, language_model, mixing, near_copies, neighbours, packing, pseudonyms, quality, token_files,
)
from reelstat.llm.queries import fold_of, tokenizer_file

ODD = [None, "", "   ", "one", "one two", "x" * 50_000, "a b c d e f g h", "A  b\tc d e f g h", "a b c d e f g h"]


def _texts(n, seed=1):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 6))) for _ in range(300)]
    texts = [pick.choices(words, k=pick.randint(5, 80)) for _ in range(n)]
    for i in range(n // 2, n):  # near copies of earlier texts
        texts[i] = [w if pick.random() > 0.03 else "new" for w in texts[i % (n // 4)]]
    return [" ".join(t) for t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + _texts(160)
    return spark.createDataFrame(
        [(i, t, f"s{i % 4}" if i % 9 else None, "not the text") for i, t in enumerate(texts)],
        "doc_id long, text string, source string, value string").repartition(3)


def _components(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("block", [1_500_000, 200])
def test_near_copies_equal_all_pairs(docs, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    got = {r[0]: tuple(r[1:]) for r in near_copies.near_copy_groups(docs, words=3, percent=85).collect()}
    assert got == _components(docs.select("doc_id", "text").collect(), 3, 85)


def test_near_copy_comparisons_stay_small(spark, monkeypatch):
    pick = random.Random(7)
    page = [f"w{i}" for i in range(120)]
    texts = [" ".join(w if pick.random() > 0.07 else f"x{pick.random()}" for w in page) for _ in range(120)]
    link = near_copies._link_visitors

    def bounded(percent):
        run = link(percent)

        def checked(key, table):
            assert sum(map(len, table.column("shingles").to_pylist())) < 2 * 2000 * 1.8
            return run(key, table)
        return checked

    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(near_copies, "_link_visitors", bounded)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in near_copies.near_copy_groups(rows, words=3, percent=85).collect()}
    assert got == _components(enumerate(texts), 3, 85)


def test_near_copies_of_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (2, "a b c"), (1, "A B C")], "doc_id long, text string")
    got = sorted(map(repr, map(tuple, near_copies.near_copy_groups(rows).collect())))
    assert got == sorted(map(repr, [(None, 1, None, True), (2, 1, 1, False), (2, 1, 1, False), (1, 1, 1, True)]))
    assert near_copies.near_copy_groups(rows.limit(0)).count() == 0


def test_differing_passages_are_recovered(spark):
    pick = random.Random(2)
    sets = [({*pick.sample(range(500), pick.randint(0, 60))}, {*pick.sample(range(500), pick.randint(0, 60))})
            for _ in range(60)] + [(set(), set()), ({1}, {1}), ({*range(400)}, {*range(3, 500)})]
    pairs = spark.createDataFrame([(i, "\n".join(map(str, a)), "\n".join(map(str, b)))
                                   for i, (a, b) in enumerate(sets)], "id long, a string, b string")
    pairs = pairs.select("id", fingerprints.digests(F.col("a")).alias("one"), fingerprints.digests(F.col("b")).alias("other"))
    found = collections.Counter((r.id, r.n) for r in fingerprints.differing(pairs, ["id"]).collect())
    assert found == collections.Counter({k: n for i, (a, b) in enumerate(sets)
                                         for k, n in (((i, 1), len(a - b)), ((i, -1), len(b - a))) if n})
    near = {r.id: r.likeness for r in fingerprints.likeness(pairs, ["id"]).collect()}
    assert all(near[i] == pytest.approx(len(a & b) / len(a | b) if a | b else 1) for i, (a, b) in enumerate(sets))


def test_fingerprints_give_their_digests_back(spark):
    texts = {i: "\n".join(f"line {j}" for j in range(i * i)) for i in range(25)} | {-1: None, -2: ""}
    rows = spark.createDataFrame([*texts.items()], "id long, text string").select(
        "id", fingerprints.digests(F.col("text")).alias("digests"))
    want = {r.id: sorted(r.digests) for r in rows.collect()}
    prints = fingerprints.fingerprints(rows, ["id"])
    assert {r.id for r in prints.collect()} == {i for i, digests in want.items() if digests}
    stored = rows.select("id").join(prints, "id", "left").checkpoint()
    assert {r.id: r.digests for r in fingerprints.digests_of(stored, ["id"]).collect()} == want


def test_sketching_tasks_grow_in_number_with_the_digests(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "DIGESTS_PER_TASK", 1000)
    lines = lambda side: F.concat_ws("\n", F.transform(
        F.sequence(F.lit(1), F.lit(10)), lambda i: F.concat_ws(" ", F.lit(side), "id", i)))
    pairs = spark.range(400).select("id", *[fingerprints.digests(lines(side)).alias(side) for side in ("one", "other")])
    tasks = lambda rows: rows.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks(fingerprints.differing(pairs, ["id"])) > 7
    assert tasks(fingerprints.fingerprints(pairs.select("id", F.col("one").alias("digests")), ["id"])) > 3
    # Without any digests there is one task and no result.
    nothing = pairs.select("id", F.lit(None).cast("array<long>").alias("one"), "other")
    assert fingerprints.differing(nothing, ["id"]).isEmpty() and fingerprints.differing(pairs.limit(0), ["id"]).isEmpty()


def test_pseudonyms_keep_format_and_links(spark):
    text = ("card 4539-1488-0343-6467, call (212) 555-0143 or 212-555-0143; 10.0.0.255 on 2020-02-29, "
            "mail ana.b7@x.org. Not valid: 4539148803436468, 300.1.1.1, 2021-02-29")
    rows = spark.createDataFrame([(1, text, None), (2, text, 5), (3, None, 1), (4, "", 1)], "id int, text string, _n int")
    got = {r.id: r for r in pseudonyms.replace_personal_values(rows, "key", count_col="n").collect()}
    assert got[1].text == got[2].text != text and got[1].n == 6
    assert (got[3].text, got[3].n, got[4].text, got[4].n) == (None, 0, "", 0)
    assert re.fullmatch(
        r"card 4\d{3}(-\d{4}){3}, call \(2\d\d\) 5\d\d-\d{4} or 2\d\d-5\d\d-\d{4}; \d+(\.\d+){3} on \d{4}-\d\d-\d\d, "
        r"mail [a-z]{3}\.[a-z]\d@x\.org\. Not valid: 4539148803436468, 300\.1\.1\.1, 2021-02-29", got[1].text)
    numbers = spark.range(17 * 4297).select(pseudonyms.permute_number(F.col("id"), (17, 4297), F.lit("k")).alias("p"))
    assert numbers.distinct().count() == 17 * 4297
    codes = spark.range(10_000).select(pseudonyms.permute_text(F.lpad(F.col("id").cast("string"), 4, "0"), F.lit("k")).alias("p"))
    assert codes.distinct().count() == 10_000


def test_pseudonyms_of_day_first_dates_and_numbers_abroad(spark):
    # All values are made up for the test.
    text = ("born 25/12/1980, call +44 20 7946 0958, +442079460958 or +49 (0)30 1234567 10.0.0.1; "
            "+1 212 555 0143, +12125550143. Not valid: 31/02/1999, 32/12/1980")
    rows = spark.createDataFrame([(text,)], "text string")
    got = pseudonyms.replace_personal_values(rows, "key", count_col="n").first()
    match = re.fullmatch(
        r"born (\d\d)/(\d\d)/\d{4}, call (\+44 2\d \d{4} \d{4}), (\+442\d{9}) or \+49 \(0\)3\d \d{7} \d+(?:\.\d+){3}; "
        r"(\+1 2\d\d 5\d\d \d{4}), (\+12\d\d5\d{6})\. Not valid: 31/02/1999, 32/12/1980", got.text)
    assert match and got.n == 7 and int(match[1]) > 12 >= int(match[2])
    assert match[3].replace(" ", "") == match[4] != "+442079460958"
    assert match[5].replace(" ", "") == match[6] != "+12125550143"
    days = spark.range(73_049).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    late = days.where("day(day) > 12").select(F.date_format("day", "dd/MM/yyyy").alias("day"))
    new = late.select(pseudonyms._date(F.col("day"), F.lit("k")).alias("new"))
    assert new.distinct().exceptAll(late).isEmpty() and new.distinct().count() == late.count() == 44_249


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    sizes = collections.Counter()
    for r in rows:
        sizes[r.source] += r.size
        assert 0 <= r.copies <= 2
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == size and own[0].target <= 2 * size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
    assert mixing.take_mix(docs).count() == sum(r.copies for r in rows)
    assertDataFrameEqual(mixing.mix(docs.repartition(7)), mixing.mix(docs))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_sequences_hold_every_token_once(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file())
    packed = packing.pack(packing.token_pieces(docs, tokenizer_file(), 128, with_ids=True), 128).toPandas()
    for doc in docs.collect():
        own = packed[packed.doc_id == doc.doc_id].sort_values("piece")
        want = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert b"".join(own.ids) == want
        assert list(own.ids_crc32) == [zlib.crc32(want[i:i + 512]) for i in range(0, len(want), 512)]
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends - packed.length == packed.offset).all() and ends.max() <= 128
    assert packed.sequence_id.nunique() <= 1.03 * packed.length.sum() / 128 + 2


def test_packed_sequences_of_the_corpus_hold_token_ids(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file())
    twice = docs.unionByName(docs)
    packed = corpus_pipeline.pack_sequences(spark, twice, "").toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends - packed.length == packed.offset).all() and ends.max() <= 2048
    assert [len(ids) for ids in packed.ids] == list(4 * packed.length)
    got = collections.Counter((r.doc_id, r.start, bytes(r.ids)) for r in packed.itertuples())
    want = collections.Counter()
    for doc in docs.collect():
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4")
        want.update({(doc.doc_id, i, ids[i:i + 2048].tobytes()): 2 for i in range(0, len(ids), 2048)})
    assert got == want


def test_archive_gives_back_exact_records(spark, scratch):
    pages = spark.createDataFrame([(3, "u3", "é" * 60), (1, "u1", "é" * 60), (2, None, None), (4, "u\r\nx", ""), (5, "u5", "b")],
                                  "page_id long, url string, html string")
    records = archive.page_records(pages)
    archive.write_archive(records, f"{scratch}/archive")
    back = archive.read_archive(spark, f"{scratch}/archive")
    assertDataFrameEqual(back.select("page_id", "header", "payload"), records)
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3
    kinds = {r.page_id: (r.t, r.to) for r in back.select("page_id", archive.header_field(F.col("header"), "WARC-Type").alias("t"),
                                                         archive.header_field(F.col("header"), "WARC-Refers-To").alias("to")).collect()}
    assert kinds[3] == ("revisit", "<urn:page:1>") and {kinds[i] for i in (1, 2, 4, 5)} == {("response", None)}
    archive.write_warc(records.orderBy("page_id").coalesce(1), f"{scratch}/warc")
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/warc/part-*"))
    want = records.orderBy("page_id").select(archive.record_bytes(F.col("header"), F.col("payload")).alias("b")).collect()
    assert data == b"".join(bytes(r.b) for r in want)


def test_quality_of_held_out_documents(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    model = quality.learn_quality(docs, labels, fold_of("doc_id", 5) != 0)
    rows = quality.with_quality(docs, model).where(fold_of("doc_id", 5) == 0).join(labels, "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in rows]) > 0.97
    odd = quality.with_quality(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert odd[0].score == odd[1].score and 0 <= odd[0].score <= 1


def test_language_model_counts_and_order(docs):
    rows = {r.doc_id: r for r in language_model.score_texts(docs, fold_of("doc_id", 10) != 0).collect()}
    words = {r.doc_id: (r.text or "").encode().lower().split() + [b""] for r in docs.collect()}
    train = collections.Counter(w for i, t in words.items() if zlib.crc32(str(i).encode()) % 10 for w in t)
    total, kinds = sum(train.values()), len(train)
    for i, t in words.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(train[w] > 0 for w in t), total)
        assert rows[i].base_score == pytest.approx(sum(np.log10((train[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in t))
        assert np.isfinite(rows[i].score) and rows[i].score < 0


def test_language_model_knows_which_word_follows_which(spark):
    # Made-up words: each is followed by the next one of its ring.
    ring = [f"w{i}" for i in range(40)]
    follow = lambda at, by: " ".join(ring[(at + by * i) % 40] for i in range(20))
    docs = spark.createDataFrame([(i, follow(i, 1)) for i in range(200)] + [(1000 + i, follow(i, 1)) for i in range(5)]
                                 + [(2000 + i, follow(i, 7)) for i in range(5)], "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 1000).collect()}
    for i in range(5):
        assert rows[1000 + i].base_score == pytest.approx(rows[2000 + i].base_score, rel=0.01)
        assert rows[1000 + i].score > rows[2000 + i].score + 10 and rows[1000 + i].score > rows[1000 + i].base_score


def test_language_model_without_words_or_training(spark):
    docs = spark.createDataFrame([("a", None), (None, ""), ("b", "x y")], "doc_id string, text string")
    for learn_from in (F.lit(False), F.col("doc_id") == "a"):
        rows = language_model.score_texts(docs, learn_from).collect()
        assert sorted(r.n_tokens for r in rows) == [1, 1, 3] and all(np.isfinite(r.score) for r in rows)


def test_customers_are_seated_one_after_another():
    pick = np.random.default_rng(4)
    base, pull, discount, tables = 0.3, 5.0, 0.6, np.ones(20_000)
    for seated in range(1, 12):
        new = (pull + discount * tables) * base
        tables += pick.random(len(tables)) < new / (seated - discount * tables + new)
    drawn = language_model.seat(np.full(20_000, 12), np.full(20_000, base), pull, discount, pick)
    assert np.bincount(drawn, minlength=13) / 20_000 == pytest.approx(
        np.bincount(tables.astype(int), minlength=13) / 20_000, abs=0.02)


def test_texts_are_read_in_order():
    pick = np.random.default_rng(2)
    size = np.array([300, 1, 80])
    words, shared = pick.integers(0, 9, 381).astype(np.uint64), pick.random(381) / 9
    strength, discount = language_model.TEXT_CONCENTRATION, language_model.TEXT_DISCOUNT
    scores, at = [], 0
    for n in size:
        score, seen, laid = 0.0, collections.Counter(), collections.Counter()
        for i in range(n):
            w, luck = words[at], language_model.mix(words[at:at + 1] + language_model.mix(np.array([i + 1], np.uint64)))[0] / 2.0**64
            new = (strength + discount * laid.total()) * shared[at]
            chance = new + seen[w] - discount * laid[w]
            score += np.log10(chance / (strength + i))
            laid[w] += not seen[w] or luck * chance < new
            seen[w] += 1
            at += 1
        scores.append(score)
    assert language_model._seated_text(words, size, shared) == pytest.approx(scores)


def test_spelling_probabilities_add_up():
    code = np.arange(0, 40_000, 7)
    model = language_model.fit_spelling(code, np.ones(len(code), np.int64) * 3, np.random.default_rng(1))
    assert model.sum(axis=1) == pytest.approx(np.ones(len(model)), abs=1e-3)


def test_nearest_vectors_recall(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(40, 16))
    x = (centres[pick.integers(0, 40, 6000)] + 0.4 * pick.normal(size=(6000, 16))).astype(np.float32)
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    x, hits = x.astype(float), 0
    for i in range(0, 6000, 20):
        scores = (x * x[i]).sum(1)
        scores[i] = -np.inf
        own = found[found.query_id == i].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 21)) and own.score.to_numpy() == pytest.approx(scores[own.vec_id])
        hits += len({*np.lexsort((np.arange(6000), -scores))[:20]} & {*own.vec_id})
    assert found.query_id.nunique() == 300 and hits / 6000 >= 0.9


def test_later_parts_return_only_better_neighbours():
    x = np.random.default_rng(4).normal(size=(200, 8))
    vectors = pa.table({"id": np.arange(200), "vector": list(x)})
    scores = np.sort((x[0] * x[2:]).sum(axis=1))
    asked = pa.table({"id": [0, 1], "vector": list(x[:2]), "least": [scores[-3], 1e300]})
    found = neighbours._best(asked, vectors.slice(2), 20)
    assert found["query"].to_pylist() == [0, 0, 0]
    assert found["score"].to_numpy() == pytest.approx(scores[:-4:-1])


def test_repeated_vectors_take_no_places(spark):
    x = np.random.default_rng(8).normal(size=(300, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id < 20")
    assertDataFrameEqual(neighbours.nearest_vectors(vectors.unionByName(vectors), asked),
                         neighbours.nearest_vectors(vectors, asked))


def test_token_files_with_documents_across_files(spark, scratch):
    pick = np.random.default_rng(6)
    ids = np.where(pick.random(5000) < 0.02, 99, pick.integers(0, 99, 5000)).astype("<u2")
    for i, part in enumerate(np.split(ids, [700, 701, 2500])):
        part.tofile(f"{scratch}/{i}.bin")
    got = sorted(map(tuple, token_files.document_lengths(spark, scratch, 99, 2, block=64).collect()))
    ends = np.flatnonzero(ids == 99)
    starts = np.concatenate([[0], ends + 1])
    want = [(i, a, b - a, b < 5000) for i, (a, b) in enumerate(zip(starts, [*ends, 5000])) if b < 5000 or a < b]
    assert got == want


def test_short_texts_with_a_new_end_stay_alike(spark):
    words = [f"word{i}" for i in range(400)]
    rows = []
    for size in (5, 20, 60, 150, 400):
        text = " ".join(words[:size])
        kept = len(text) - len(text) // 3
        rows.append((size, text, text[:kept] + "other things said here " * size))
    pairs = spark.createDataFrame(rows, "id long, a string, b string").select(
        "id", fingerprints.digests(F.col("a")).alias("one"), fingerprints.digests(F.substr("b", F.lit(1), F.length("a"))).alias("other"))
    near = {r.id: r.likeness for r in fingerprints.likeness(pairs, ["id"]).collect()}
    # Of five words, one piece of four is left in each text: 1 / 7.
    assert len(near) == 5 and min(near.values()) > 0.14


@pytest.mark.parametrize("width, end", [(1, 0), (2, 0x0A0A), (2, 0xFFFF), (4, 0)])
def test_token_files_are_read_in_splits(spark, scratch, width, end):
    # Many ids share bytes with the end id, so that its bytes also stand where no token begins.
    pick = np.random.default_rng(width)
    near = np.array([0, 1, end, end, 10, 11, 13, end & 255, 255 << 8 * (width - 1)], np.uint64)
    ids = near[pick.integers(0, len(near), 60_000)].astype(f"<u{width}")
    ids[:4] = np.frombuffer(b"\xef\xbb\xbf\x01" * 4, f"<u{width}")[:4]  # begins like a text file with a byte order mark
    ids[-1] = 10 << 8 * (width - 1)
    for i, part in enumerate(np.split(ids, [40_000, 40_001, 40_002])):
        part.tofile(f"{scratch}/{i}.bin")
    ends = np.flatnonzero(ids == end)
    starts = np.concatenate([[0], ends + 1])
    want = [(i, a, b - a, b < len(ids)) for i, (a, b) in enumerate(zip(starts, [*ends, len(ids)])) if b < len(ids) or a < b]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        got = token_files.document_lengths(spark, scratch, end, width, block=1000).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got)) == want


def test_token_files_that_end_within_a_token(spark, scratch):
    with open(f"{scratch}/0.bin", "wb") as file:
        file.write(b"abc")
    with pytest.raises(Exception, match="ends within a token"):
        token_files.document_lengths(spark, scratch, 0, 2).collect()


def test_dates_are_linked_across_formats(spark):
    dates = ["1980-12-25", "25.12.1980", "12/25/1980", "25/12/1980", "1980-12-05", "05.12.1980", "12/05/1980"]
    rows = spark.createDataFrame([(" ".join(dates),)], "text string")
    new = pseudonyms.replace_personal_values(rows, "key").first().text.split()
    late, early = new[0].split("-"), new[4].split("-")
    assert new[1:4] == ["{2}.{1}.{0}".format(*late), "{1}/{2}/{0}".format(*late), "{2}/{1}/{0}".format(*late)]
    assert new[5:] == ["{2}.{1}.{0}".format(*early), "{1}/{2}/{0}".format(*early)]
    days = spark.range(73_049).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("day"))
    new = days.select(pseudonyms._date(F.col("day"), F.lit("k")).alias("new"))
    assert new.distinct().count() == 73_049 and new.exceptAll(days).isEmpty()


def test_lost_payloads_raise_an_error(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "b")], "page_id long, url string, html string")
    archive.archive_pages(pages, scratch)
    assertDataFrameEqual(archive.read_archive(spark, scratch).select("page_id", "header", "payload"), archive.page_records(pages))
    stored = spark.read.parquet(f"{scratch}/payloads").where("payload = X'61'").collect()
    spark.createDataFrame(stored, "digest string, payload binary").write.mode("overwrite").parquet(f"{scratch}/payloads")
    with pytest.raises(Exception, match="no payload is stored"):
        archive.read_archive(spark, scratch).select("payload_bytes").collect()


def test_empty_tables_give_empty_results(spark, scratch):
    from reelstat.llm import queries
    for name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet")
        table.limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for query in (queries.near_copy_groups, queries.pseudonymised_documents, queries.document_quality, queries.packed_sequences,
                  queries.source_mix, queries.archived_pages, queries.nearest_embeddings, queries.document_scores,
                  queries.benchmark_contamination, queries.benchmark_like_sample, queries.filter_interactions, corpus_pipeline.run):
        assert query(spark, scratch).count() == 0, query.__name__


def test_helper_columns_never_clash_with_those_of_the_input(spark):
    names = ["_found", "_mix", "_deal", "_group", "_score", "_row", "digest", "score", "copies", "sequence_id"]
    docs = spark.createDataFrame([(i, "word " * i, "s", *names) for i in range(1, 30)],
                                 ["doc_id", "text", "source", *names]).withColumn("payload", F.encode("text", "UTF-8"))
    kept = lambda df: {tuple(r[n] for n in names if n in df.columns) for r in df.collect()}
    assert kept(pseudonyms.replace_personal_values(docs, "key")) == kept(mixing.take_mix(docs)) == {tuple(names)}
    packed = packing.pack(docs.withColumn("length", F.col("doc_id")), 64)
    assert {r["_deal"] + r["_group"] for r in packed.collect()} == {"_deal_group"} and packed.columns.count("sequence_id") == 1
    assert kept(corpus_pipeline.drop_near_copies(spark, docs.drop("payload"), "")) == {tuple(names)}
