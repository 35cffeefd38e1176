"""Corpus operators against brute-force readings of small tables.

All texts, ids, keys and vectors are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nocturne.llm import (
    decontamination,
    mixing,
    ngram_join,
    repeated_passages,
    secrets,
    sharding,
    similar_lines,
    top_products,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, source string, size string, target string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(seed, n, vocabulary=5_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def _texts():
    """Copies, edited copies, shared passages and odd texts."""
    base, passage = _words(1, 120), _words(2, 30)
    texts = [" ".join(_words(10 + i, 60)) for i in range(6)]
    texts += [" ".join(base), " ".join(base), " ".join(base[:60] + ["other"] + base[61:]), "\t" + "\n".join(base).upper()]
    texts += [" ".join(_words(20 + i, 15) + passage + _words(30 + i, 15)) for i in range(4)]
    texts += [None, "", " \n\t ", "one", "One", "two words", "two  WORDS", "ha " * 90, " ".join(_words(3, 30_000))]
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "extra", None) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("length,threshold", [(3, 90), (5, 80)])
def test_ngram_groups(documents, length, threshold):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in _texts():
        w = WORD.findall((text or "").translate(upper))
        sets.append({tuple(w[i : i + length]) for i in range(max(len(w) - length, 0) + 1)} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= threshold * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r[0]: (r[1], r[2]) for r in ngram_join.ngram_groups(documents, length, threshold).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group) - 4


def test_repeated_passages(documents):
    seen, want = set(), {}
    for i, text in enumerate(_texts()):
        w = WORD.findall(text or "")
        gone = set()
        for p in range(len(w) - 19):
            window = tuple(w[p : p + 20])
            gone |= set(range(p, p + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(w), len(gone))
    got = {r[0]: (r[1], r[2]) for r in repeated_passages.remove_repeated_passages(documents).collect()}
    assert got == want
    assert want[7] == (120, 120) and want[12][1] == 30


def test_kept_text_and_removed_spans_make_up_the_documents(documents):
    for r in repeated_passages.remove_repeated_passages(documents).collect():
        w = WORD.findall(_texts()[r["doc_id"]] or "")
        gone = {i for span in r["removed"] for i in range(span["from_word"], span["to_word"])}
        assert len(gone) == r["n_removed"]
        assert r["kept_text"] == " ".join(x for i, x in enumerate(w) if i not in gone)


def test_a_phrase_in_many_contexts_is_spread_over_shards(spark, documents, monkeypatch):
    phrase = _words(4, 12)
    texts = [" ".join(_words(2_000 + i, 25) + phrase + _words(3_000 + i, 25)) for i in range(60)]
    common = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    repeated = repeated_passages._repeated_anchors(common)
    assert repeated.agg(F.max("n")).first()[0] > 20
    monkeypatch.setattr(repeated_passages, "CROWDED", 3)
    recurring = spark.sparkContext.broadcast(repeated_passages.build_filter(repeated))
    stretches = repeated_passages._sharded_stretches(common, repeated, recurring)
    assert stretches.groupBy("seed").count().agg(F.max("count")).first()[0] <= 3
    test_repeated_passages(documents)


def test_similar_lines(spark):
    line = _words(5, 20)
    texts = [" ".join(line) + "\nshort\n\n", "short\n" + " ".join(reversed(line[1:])), " ".join(line[6:]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_lines"], r["removed"]) for r in similar_lines.similar_lines(docs).collect()}
    assert got == {0: (4, []), 1: (2, [0, 1]), 2: (1, []), 3: (0, []), 4: (1, [])}


def test_similar_lines_equal_brute_force(spark):
    rng = random.Random(8)
    seen = [_words(i, rng.choice([3, 5, 12, 40])) for i in range(12)]
    texts = []
    for _ in range(60):  # families of edited lines, some of them chains of small edits
        lines = []
        for _ in range(3):
            line = list(rng.choice(seen))
            for _ in range(rng.randrange(5)):
                line[rng.randrange(len(line))] = f"w{rng.randrange(5_000)}"
            seen.append(line)
            lines.append(" ".join(line))
        texts.append("\n".join([*lines, ""]))
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string").repartition(4)
    earlier, expected = [], {None: []}
    for i, text in enumerate(texts):
        expected[i] = []
        for k, line in enumerate(text.split("\n")):
            words = set(WORD.findall(line))
            if words and any(100 * len(words & e) >= 80 * len(words | e) for e in earlier):
                expected[i].append(k)
            earlier.append(words)
    assert {r["doc_id"]: r["removed"] for r in similar_lines.similar_lines(docs).collect()} == expected
    assert sum(map(len, expected.values())) > 20


def test_source_mix_meets_targets(documents):
    rows = mixing.words_taken(documents).collect()
    assert len(rows) == len(_texts())
    taken, goals = {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        goals[r["source"]] = (r["target"], r["source_size"])
    assert all(abs(taken[s] - goal) <= 1 and goal <= 3 * size + 1e-6 for s, (goal, size) in goals.items())
    assert sum(g for g, _ in goals.values()) == pytest.approx(sum(r["size"] for r in rows))
    again = mixing.words_taken(documents.repartition(5)).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in again) == sorted((r["doc_id"], r["taken"]) for r in rows)


def test_targets_reshare_what_limits_cut_off(spark):
    sizes = {"a": (1000, 1), "b": (10, 2), "c": (100, 3), None: (0, 1)}
    limit, goal, free = {s: 3 * n for s, (n, _) in sizes.items()}, {}, 1110.0
    open_ = set(sizes)
    while True:  # share, fix what is above its limit, share the rest again
        weights = sum(sizes[s][1] for s in open_)
        above = {s for s in open_ if free * sizes[s][1] / weights >= limit[s]}
        if not above:
            break
        goal |= {s: limit[s] for s in above}
        free -= sum(limit[s] for s in above)
        open_ -= above
    goal |= {s: free * sizes[s][1] / sum(sizes[x][1] for x in open_) for s in open_}
    df = spark.createDataFrame([(s, *v) for s, v in sizes.items()], "source string, source_size long, weight int")
    got = {r["source"]: r["target"] for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(goal)


def test_shards_are_even_and_keep_groups(spark):
    texts = [f"text {i % 400} " * (i % 400 % 7 + 1) for i in range(1_200)] + [None, None, ""]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.shard_manifest(docs, 5).collect()
    shards, home = {}, {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r)
        assert home.setdefault(texts[r["doc_id"]], r["shard"]) == r["shard"]
    assert sorted(shards) == list(range(5)) and len(rows) == len(texts)
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) < 1.02 * min(sizes)


@pytest.mark.parametrize("copies,shards", [(3_000, 10), (40, 4)])
def test_one_large_group_leaves_the_other_shards_even(spark, copies, shards):
    texts = ["the same text " * 4] * copies + [f"text {i} " * 3 for i in range(2_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = {}
    for r in sharding.shard_manifest(docs, shards).collect():
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
    others = sorted(sizes.values())[: shards - 1]
    assert len(sizes) == shards and max(others) < 1.02 * min(others)


def test_shards_of_fixed_capacity(spark):
    """Few shards, none overfull but that of a group which is too large for any."""
    texts = ["x" * 984] * 3 + ["y" * 1_184, "z" * 784, *(f"{i:84}" for i in range(20))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = {}
    for r in sharding.shard_documents(docs, capacity=2_000).collect():
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
    assert sorted(sizes.values()) == [2_000, 2_000, 3_000]


def test_columns_of_any_name_are_kept(spark):
    names = ["doc_id", "text", "source", "parcel", "_order", "_id", "group", "bundle", "order", "one", "own", "kept", "_copies"]
    rows = [(i, f"text {i}", "s", *"abcdefghij") for i in range(50)]
    docs = spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names))
    assert sorted(map(tuple, sharding.shard_documents(docs, 3).select(*names).collect())) == rows
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == names and sorted(map(tuple, mixed.distinct().collect())) == rows


def test_ngram_groups_with_large_agreeing_sets(documents, monkeypatch):
    """Agreeing sets compared part by part give the same groups."""
    monkeypatch.setattr(ngram_join, "SET_ROWS", 2)
    test_ngram_groups(documents, 5, 80)


def test_ngram_groups_of_short_texts_equal_brute_force(spark):
    """Small sets often have empty column groups."""
    rng = random.Random(9)
    texts = []
    for i in range(150):
        words = _words(4_000 + i, rng.randrange(5, 40))
        texts.append(" ".join(words))
        for _ in range(2):
            edited = list(words)
            edited[rng.choice([0, -1, rng.randrange(len(edited))])] = "edited"
            texts.append(" ".join(edited[rng.randrange(2):]))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(len(t.split()) - 4, 1))} for t in texts]
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if 100 * len(x & sets[b]) >= 80 * len(x | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r[0]: r[2] for r in ngram_join.ngram_groups(docs, 5, 80).collect()} == dict(enumerate(group))
    assert len(set(group)) < len(group) - 50


def test_best_fit_opens_few_shards():
    placed = sharding.best_fit_decreasing({0: 6, 1: 5, 2: 5, 3: 4, 4: 3, 5: 7}, capacity=10)
    assert len(set(placed.values())) == 3
    assert placed[0] == placed[3] and placed[1] == placed[2] and placed[4] == placed[5]


def test_toxicity_on_held_out_rows(spark):
    bad = ["grumlo", "snarfle", "blechtic"]  # invented insults
    rows = []
    for i in range(600):
        w = _words(1_000 + i, 40)
        if i % 4 == 0:
            w[i % 40] = bad[i % 3] + random.Random(i).choice(["", "s", "ish"])
        rows.append((i, " ".join(w), int(i % 4 == 0)))
    rows += [(600, None, None), (601, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_scores(docs, docs.select("doc_id", "toxic")).join(docs.select("doc_id", "toxic"), "doc_id")
    held = scored.where("held_out and toxic is not null").collect()
    assert len(held) > 80
    assert sum(r["predicted"] == r["toxic"] for r in held) >= 0.95 * len(held)
    assert scored.where("doc_id >= 600 and score between 0 and 0.3").count() == 2
    assert any(r["neighbours"] for r in held if r["toxic"])


def test_nearest_examples_equal_all_cosines(spark):
    """Every term counts, however rare or telling: compared with cosines of all pairs in plain Python."""
    rng = random.Random(5)
    texts = {i: " ".join(f"{rng.choice('abcdefg') * 3}{rng.randrange(9) ** 3}" for _ in range(rng.choice([1, 5, 40, 300]))) for i in range(400)}
    texts |= {400: texts[3], 401: texts[3].upper(), 402: "nowhere"}
    toxic = {i: int("aaa1" in texts[i].split()) for i in range(0, 400, 2)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int")

    def terms(text):
        words = text.lower().split()
        return Counter([("word", w) for w in words] + [(k, w[:k]) for w in words for k in (4, 5, 6) if len(w) >= k])

    counts = {i: terms(t) for i, t in texts.items()}
    held, examples, hits = Counter(), Counter(), Counter()
    for i, c in counts.items():
        held.update(c.keys())
        examples.update(c.keys() if i in toxic else ())
        hits.update(c.keys() if toxic.get(i) else ())
    share = sum(toxic.values()) / len(toxic)

    def factor(t):
        off = abs(hits[t] - examples[t] * share) / math.sqrt(examples[t] * share * (1 - share) + 0.25)
        return math.log((len(texts) + 1) / (held[t] + 0.5)) * (1 + off)

    vectors = {}
    for i, c in counts.items():
        v = {t: (1 + math.log(n)) * factor(t) for t, n in c.items() if examples[t]}
        norm = math.sqrt(sum(w * w for w in v.values()))
        vectors[i] = {t: w / norm for t, w in v.items()}
    scored = toxicity.score_documents(docs, *toxicity.fit_examples(docs, labels)).collect()
    assert len(scored) == len(texts)
    for r in scored:
        cosines = {e: sum(w * vectors[e].get(t, 0) for t, w in vectors[r["doc_id"]].items()) for e in toxic}
        best = sorted((c for c in cosines.values() if c > 1e-5), reverse=True)[: toxicity.NEIGHBOURS]
        assert [n["similarity"] for n in r["neighbours"]] == pytest.approx(best, abs=1e-5)
        assert all(cosines[n["doc_id"]] == pytest.approx(n["similarity"], abs=1e-5) for n in r["neighbours"])


def test_edited_benchmark_copies_are_found(spark):
    item, other = _words(50, 30), _words(51, 30)
    edited = item[:8] + ["changed"] + item[9:15] + item[16:22] + ["added"] + item[22:]
    texts = [_words(60, 50) + item + _words(61, 50), _words(62, 20) + edited, _words(63, 90), [w + "." for w in item]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(4, None), (5, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, "short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert set(got) == {(0, 7), (1, 7), (3, 7)}
    assert got[0, 7]["score"] == 1 and (got[0, 7]["from_word"], got[0, 7]["to_word"]) == (50, 80)
    assert 0.7 < got[1, 7]["score"] < 1


@pytest.mark.parametrize("every", [4, 5])
def test_copies_with_short_unchanged_runs_are_found(spark, every):
    item = _words(52, 20)
    edited = [f"changed{i}" if i % every == every - 1 else w for i, w in enumerate(item)]
    # The whole copies hold the seeds that the edited one lost.
    texts = [_words(64, 40) + edited + _words(65, 40), item, item + _words(66, 9)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for kept in (docs, docs.where("doc_id = 0")):
        found = decontamination.benchmark_leaks(kept, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
        assert {r["doc_id"] for r in found.collect()} == {r["doc_id"] for r in kept.collect()}


def test_secrets(spark):
    key = "AKIA" + "Q7RT" * 4  # none of these keys is real
    texts = [
        f"é password = 'hunter22' and {key}",
        "token: abc",
        "deadbeef" * 4,
        "x = kR9vTq2LmZ8wYb4NcE7hUj3PsD6fGa1XoV5iBtQe0nMrWyHz",
        "Donaudampfschifffahrtsgesellschaft " * 20,
        None,
        "",
    ]
    rows = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert rows[0]["spans"] == f"assign:2:22,access:28:{28 + len(key)}"
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for r in rows[:3]] == [(1, 1, 0), (0, 0, 0), (0, 0, 1)]
    assert rows[2]["spans"] == "hex:0:32"
    assert rows[3]["spans"] == "random:4:52"
    assert [r["spans"] for r in rows[4:]] == ["", "", ""]


def test_top_products(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BUCKET_ROWS", 50)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 24)) * rng.choice([0.5, 1, 4], size=(400, 1))
    vectors[5] = vectors[9]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 24), (902, [float("nan")] * 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * vectors).astype(np.int64)
    want = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        want += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    got = top_products.top_products(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == want


def test_url_filter_judges_by_fetch_time(spark):
    entries = [("bad.example", "2024-02-01", True), ("bad.example", "2024-03-01", False), ("x.bad.example", "2024-04-01", True)]
    captures = [
        (1, "https://A.bad.example/p", "2024-02-01"),
        (2, "https://bad.example:80/", "2024-03-01"),
        (3, "http://u@y.x.bad.example", "2024-05-01"),
        (4, "https://notbad.example/", "2024-02-10"),
        (5, None, "2024-02-10"),
        (6, "https://bad.example", None),
    ]
    entries = spark.createDataFrame(entries, "domain string, day string, listed boolean")
    captures = spark.createDataFrame(captures, "page_id long, url string, day string")
    at = F.to_timestamp("day")
    got = url_filter.judge_captures(captures.withColumn("fetched_at", at), entries.withColumn("changed_at", at)).collect()
    assert {r["page_id"]: r["domain"] for r in got if r["blocked"]} == {1: "bad.example", 3: "x.bad.example"}
    assert len(got) == 6


@pytest.mark.parametrize(
    "job",
    [
        ngram_join.ngram_groups,
        repeated_passages.remove_repeated_passages,
        similar_lines.similar_lines,
        mixing.words_taken,
        mixing.mix_documents,
        secrets.secret_spans,
        lambda d: sharding.shard_manifest(d, 3),
        lambda d: sharding.shard_documents(d, 3),
        lambda d: toxicity.toxicity_scores(d, d.select("doc_id", F.lit(1).alias("toxic"))),
        lambda d: decontamination.benchmark_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    ],
)
def test_empty_tables_give_empty_results(nothing, job):
    assert job(nothing).count() == 0
