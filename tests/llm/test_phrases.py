"""Phrases and their counts. All texts are made up for the tests."""

import os
import re
from collections import Counter

import duckdb
import pytest

from compare import rows_equal
from fundlens.llm import phrases
from fundlens.llm.store import read_texts


def counted(rows):
    """Phrases of one to three words per language, one text after another."""
    found = Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", text or ""):
            words = re.findall(r"[^ \t]+", piece.translate({c: c + 32 for c in range(65, 91)}))
            for size in (1, 2, 3):
                found.update((lang or "und", " ".join(words[i:i + size])) for i in range(len(words) - size + 1))
    return found


@pytest.mark.parametrize("tree", [phrases.TREE, 20, 3])
def test_trees_of_any_size_give_the_same_counts(spark, monkeypatch, tree):
    monkeypatch.setattr(phrases, "TREE", tree)
    rows = [("the cat sat on the mat. The cat sat,the cat\tsat\non it", "en"), ("the the the the the the", "en"), (None, "en"),
            ("", None), ("É é É\x0bthe cat; ..!", None), ("a\x1cb   c", "und"), ("the cat " * 500, "de"), ("one", "x\ty")] * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, f int").repartition(3)
    counts, totals = phrases.phrase_counts(docs, 2)
    want = counted(rows)
    got = [(r.lang, r.phrase, r.f) for r in counts.collect()]
    assert sorted(got) == sorted((*k, f) for k, f in want.items() if f >= 2)
    assert {r.lang: r.n for r in totals.collect()} == {
        lang: sum(f for (of, phrase), f in want.items() if of == lang and " " not in phrase) for lang in {k[0] for k in want}}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_collocations_match_reference_sql(spark, data_root, folder):
    found = phrases.collocations(read_texts(spark, os.path.join(data_root, folder)))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(data_root, folder, 'documents.parquet')}'")
    with open(os.path.join(os.path.dirname(phrases.__file__), "collocations.sql")) as statement:
        want = con.sql(statement.read())
    assert want.columns == found.columns
    equal, why = rows_equal([tuple(r) for r in found.collect()], want.fetchall())
    assert equal, why


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
