"""Operators over all rows of a table: copies, mixing, shards, scores, neighbours. All texts are made up."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import components, exact, mixing, near, scoring, shards, topk


def union_find(pairs):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_components_of_chains_stars_and_random_links(spark):
    pairs = [(i, i + 1) for i in range(100, 130)] + [(200, i) for i in range(201, 260)]
    pairs += [tuple(map(int, p)) for p in np.random.default_rng(3).integers(300, 400, (70, 2))]
    found = components.components(spark.createDataFrame([*pairs, (None, 4), (5, 5)], "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == union_find(p for p in pairs if p[0] != p[1])


COPIES = [(3, "a  b\tc"), (1, "a b c"), (2, "a b c "), (4, None), (5, ""), (6, "A b c"), (7, "a b c"), (None, "a b c"),
          (6, "A b c")]


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.length(text) % 2], ids=["sha256", "colliding"])
def test_exact_groups_compare_whole_texts(documents, digest):
    rows = exact.exact_groups(documents(COPIES), digest).collect()
    found = {r.doc_id: (r.keep_id, r.kept) for r in rows if r.doc_id}
    assert len(rows) == len(COPIES)
    assert found == {1: (1, True), 3: (1, False), 7: (1, False), 2: (2, True), 4: (4, True), 5: (4, False), 6: (6, True)}
    assert [r.kept for r in rows if r.doc_id is None] == [True]


def test_dropping_exact_copies_keeps_columns(documents):
    docs = documents(COPIES)
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == {1: 1, 2: 1, 4: 1, 6: 1}


def test_a_table_loaded_twice_loses_its_second_copy(documents):
    docs = documents([(1, "a b"), (2, "c d"), (None, "no id"), (None, "c  d")] * 2)
    for drop in (exact.drop_exact_copies, near.drop_near_copies):
        assert sorted((r.doc_id or 0, r.text) for r in drop(docs).collect()) == [(0, "no id"), (1, "a b"), (2, "c d")]


def test_repeated_ids_lose_only_the_copied_text(documents):
    docs = documents([(1, "a b"), (5, "a  b"), (5, "own text"), (6, "own text"), (7, "a b")])
    groups = exact.exact_groups(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in groups) == [(1, 1, 3), (5, 1, 3), (5, 5, 2), (6, 5, 2), (7, 1, 3)]
    assert sorted((r.doc_id, r.text) for r in exact.drop_exact_copies(docs).collect()) == [(1, "a b"), (5, "own text")]
    assert sorted((r.doc_id, r.text) for r in near.drop_near_copies(docs).collect()) == [(1, "a b"), (5, "own text")]


def test_near_groups_equal_all_pairs(documents):
    made = np.random.default_rng(4)
    rows, words = [], [f"w{i}" for i in range(3000)]
    for family in range(12):
        base = list(made.choice(words, 120))
        for copy in range(family + 1):
            text = list(base)
            for at in made.integers(0, 120, copy % 5):
                text[at] = "changed"
            rows.append((len(rows) + 1, " ".join(text)))
    rows += [(900, None), (901, " "), (902, "two words"), (903, "Two  WORDS"), (None, rows[0][1]), (904, rows[3][1])]
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} for i, t in rows if i and (w := (t or "").lower().split())}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = union_find(links)
    docs = documents(rows)
    found = near.near_groups(docs, width=4).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id:
            assert row.component_id == expected.get(row.doc_id, row.doc_id)
            assert row.n_shingles == len(sets.get(row.doc_id, ()))
            assert row.kept == (row.doc_id == row.component_id)
        else:
            assert row.component_id is None and row.kept
    assert near.drop_near_copies(docs).columns == docs.columns


def test_near_copies_are_found_among_very_many_similar_pages(documents, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 90)
    # Two pages share 77 % of their runs of four words, which is the template's part; a page and its copy share 82 %.
    template = [f"t{i}" for i in range(175)]
    pages = [[*template, *[f"p{page}x{i}" for i in range(25)]] for page in range(700)]
    copies = {10_000 + i: [*pages[i][:181], *[f"c{i}x{k}" for k in range(19)]] for i in range(0, 700, 5)}
    docs = documents([(i, " ".join(words)) for i, words in [*enumerate(pages), *copies.items()]])
    component = {r.doc_id: r.component_id for r in near.near_groups(docs, width=4).collect()}
    assert component == {i: i % 10_000 for i in component}


def test_mix_comes_near_its_targets(documents):
    made = np.random.default_rng(5)
    rows = [(i, "w " * int(made.integers(0, 60)), [None, "a", "b", "big", "big", "big"][i % 6]) for i in range(900)]
    docs = documents([*rows, (None, "one two", "a"), (2000, None, "a"), (2001, "x", "tiny")])
    found = mixing.mix(docs, shards=5).collect()
    again = {r.doc_id: r.mix_copies for r in mixing.mix(docs, shards=5).collect()}
    taken, targets, sizes = Counter(), {}, Counter()
    for r in found:
        taken[r.source] += r.mix_size * r.mix_copies
        sizes[r.source] += r.mix_size
        targets[r.source] = r.mix_target
        assert r.mix_copies <= 3 and len(r.mix_shards) == r.mix_copies and again[r.doc_id] == r.mix_copies
        assert all(0 <= s < 5 for s in r.mix_shards)
    assert len(found) == 903
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert targets["tiny"] == 3
    assert all(abs(taken[s] - targets[s]) <= 30 for s in targets)
    assert mixing.mixed_documents(docs).count() == sum(mixing.mix(docs).select("mix_copies").toPandas()["mix_copies"])


def test_a_long_text_does_not_end_the_draw_of_its_source(documents):
    rows = [(0, "w " * 9000, "a"), *[(i, "w " * 20, "a" if i <= 400 else "b") for i in range(1, 1251)]]
    found = mixing.mix(documents(rows), weights=(1, 3)).where("source = 'a'").collect()
    assert found[0].mix_target == 8500
    assert sum(r.mix_size * r.mix_copies for r in found) == 8000  # all short texts


def test_split_quotas_add_up(spark):
    quotas = spark.createDataFrame([([500, 0, 37, 1],)], "quotas array<bigint>")
    split = {r.shard: r.quotas for r in mixing.split_quotas(quotas, 6, seed=1).collect()}
    assert sorted(split) == list(range(6))
    assert np.sum(list(split.values()), axis=0).tolist() == [500, 0, 37, 1]
    assert all(abs(sum(q) - 538 / 6) <= 2 for q in split.values())


def test_shards_are_gapless_and_grow_into_the_new_one(documents):
    docs = documents([*[(i, f"text {i}") for i in range(500)], (None, "no id"), (None, None)])
    found = shards.shuffle_into_shards(docs, shards=7, bucket_bytes=300).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 7)
    assert len(found) == 502 and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_rows_of_one_key_spread_over_buckets_of_their_shard(documents, monkeypatch):
    written = {}

    def keep(df, name, write=shards.staged):
        written[name] = write(df, name)
        return written[name]

    monkeypatch.setattr(shards, "staged", keep)
    docs = documents([*[(i, f"text {i}") for i in range(300)], *[(7, "same text")] * 300, *[(None, None)] * 700])
    found = shards.shuffle_into_shards(docs, shards=3, bucket_bytes=200).collect()
    assert len(found) == 1300 and len({(r.shard, r.slot) for r in found}) == 1300
    assert len({r.shard for r in found if r.doc_id == 7}) == len({r.shard for r in found if r.doc_id is None}) == 1
    assert max(r["count"] for r in written["shards"].groupBy("shard", "bucket").count().collect()) < 200


@pytest.mark.parametrize("limit", [2_000_000, 5], ids=["one block", "many blocks and parts"])
def test_backoff_scores_equal_plain_counts(documents, monkeypatch, limit):
    monkeypatch.setattr(scoring, "BLOCK_WORDS", limit)
    monkeypatch.setattr(scoring, "PART_WORDS", limit)
    texts = {1: "the cat sat", 2: "the cat ran off the mat", 3: "The  dog sat", 4: None, 5: "the cat sat", 6: "on on on",
             7: " ", None: "the Éclair", 2**60 + 1: "the éclair sat"}
    found = {r.doc_id: r for r in scoring.backoff_scores(documents(list(texts.items()))).collect()}
    words = {i: ["^", *re.findall(r"\S+", (t or "").lower())] for i, t in texts.items()}
    assert found.keys() == words.keys()
    for i, own in words.items():
        others = [w for j, w in words.items() if j != i]
        single, pairs = Counter(x for w in others for x in w), Counter(p for w in others for p in zip(w, w[1:]))
        size = sum(len(w) - 1 for w in others)
        score = sum(math.log(pairs[h, t] / single[h] if pairs[h, t] else 0.4 * max(single[t], 0.5) / size)
                    for h, t in zip(own, own[1:]))
        assert found[i].log_score == pytest.approx(score) and found[i].words == len(own) - 1
        assert found[i].per_word == (pytest.approx(score / (len(own) - 1)) if len(own) > 1 else None)


def test_nearest_equals_brute_force(spark):
    made = np.random.default_rng(6)
    points = np.vstack([made.integers(-50, 50, (300, 8)), np.repeat(made.integers(-50, 50, (5, 8)), 30, axis=0)]) / 1024
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(9000, None), (9001, [1.0, None]), (9002, [float("nan")]), (9003, [float("inf")])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>").select(
        "vec_id", topk.whole_numbers().alias("vector"))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.nearest(vectors.where("vec_id % 10 = 0"), vectors).collect()}
    whole = np.floor(points * 1024).astype(int)
    for i in range(0, len(points), 10):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort([np.arange(len(points)), -scores]) if j != i][:10]
        assert [found[i, k + 1] for k in range(10)] == [(j, scores[j]) for j in best]
    assert len(found) == 450


@pytest.mark.parametrize("size", [3, 2**20], ids=["as floats", "beyond floats"])
def test_node_pairs_left_out_change_no_neighbour(monkeypatch, size):
    monkeypatch.setattr(topk, "LEAF", 8)
    made, compared = np.random.default_rng(8), []
    # Tight clusters in different directions, with repeated vectors and thus ties.
    centres = np.repeat(made.integers(-300, 300, (20, 6)), 40, axis=0)
    points = (centres + made.integers(-2, 3, centres.shape)) * size
    ids, queries = made.permutation(len(points)), np.arange(0, len(points), 7)
    task = topk.Search(points[queries], ids[queries], points, ids, 10)
    compare = task.compare
    monkeypatch.setattr(task, "compare", lambda group, rows: (compared.append(len(group) * len(rows)), compare(group, rows)))
    task.run()
    scores = points[queries] @ points.T
    for place, query in enumerate(queries):
        best = [i for i in np.lexsort([ids, -scores[place]]) if i != query][:10]
        assert task.found[place].tolist() == ids[best].tolist()
        assert task.scores[place].tolist() == scores[place, best].tolist()
    assert sum(compared) < scores.size / 3


def test_empty_tables(documents):
    none = documents([(1, "x")]).where("doc_id = 2")
    for operator in (exact.exact_groups, near.near_groups, mixing.mix, mixing.mixed_documents, shards.shuffle_into_shards,
                     scoring.backoff_scores):
        assert operator(none).count() == 0, operator.__name__
    assert exact.drop_exact_copies(none).count() == near.drop_near_copies(none).count() == 0


def test_columns_named_like_those_of_an_operator_stay(documents):
    rows = [(1, "a b", "x"), (2, "a b", "x"), (3, "c d e", None), (4, None, "y")]
    names = ["bucket", "place", "start", "row", "rows", "key", "salt", "repeated", "gone", "digest", "whole", "block", "bounds",
             "copies", "shards", "mix_source", "target", "low", "blocks"]
    docs = documents(rows).withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for operator in (shards.shuffle_into_shards, mixing.mix, mixing.mixed_documents, exact.drop_exact_copies, near.drop_near_copies):
        found = operator(docs).select(docs.columns).collect()
        assert found, operator.__name__
        assert all(r[name] == f"{name}{r.doc_id}" for r in found for name in names), operator.__name__


def test_exact_groups_and_shards_equal_plain_code(documents):
    made = np.random.default_rng(9)
    texts = {i: " ".join(made.choice(["a", "b", " ", "\t"], made.integers(0, 5))) for i in range(400)}
    docs = documents(list(texts.items()))
    whole = {i: re.sub(r"[ \t-\r]+", " ", t) for i, t in texts.items()}
    groups = {}
    for i, t in whole.items():
        groups.setdefault(t, []).append(i)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.exact_groups(docs).collect()}
    assert found == {i: (min(groups[t]), len(groups[t]), i == min(groups[t])) for i, t in whole.items()}
    kept = exact.drop_exact_copies(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted((min(g), texts[min(g)]) for g in groups.values())
    placed = shards.shuffle_into_shards(docs, shards=5, bucket_bytes=100).collect()
    assert {r.doc_id: r.text for r in placed} == texts and len(placed) == len(texts)


def plain_targets(sizes, weights):
    """Targets of a mix, shared out again as long as a source passes three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found, rest = {}, sum(sizes.values())
    while len(found) < len(order):
        open_ones = [s for s in order if s not in found]
        share = {s: rest * weight[s] / sum(weight[o] for o in open_ones) for s in open_ones}
        full = [s for s in open_ones if share[s] > 3 * sizes[s]]
        found |= {s: 3 * sizes[s] for s in full} if full else share
        rest -= sum(3 * sizes[s] for s in full)
    return found


def test_mix_targets_equal_repeated_sharing(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 20, None: 5, "d": 400}, {"a": 1, "b": 1, "c": 10_000}, {"z": 7}):
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
        found = {r.source: r.target for r in mixing.targets(table).collect()}
        assert found == pytest.approx(plain_targets(sizes, (1, 2, 3)))


def test_neighbours_of_empty_tables(spark):
    some = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id bigint, vector array<bigint>")
    none = some.where("vec_id = 0")
    assert topk.nearest(none, some).count() == topk.nearest(some, none).count() == topk.nearest(none, none).count() == 0
