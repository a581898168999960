"""Operators that look at each text: secrets, tokens, packing, quality, counts. All texts are made up."""

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundlens.llm import lengths, packing, quality, secrets
from fundlens.llm.tokens import tokenizer_path, word_ids

ODD_TEXTS = [None, "", "   ", "Zürich's ÉTÉ, don't I'LL!!", "x<|endoftext|>y <|ENDOFTEXT|>", "a\x1cb c Σας ΑΣ",
             "12ab 3.14 ***word&&&", "İstanbul ß é", "word " * 9000]


def encoded(text):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_ids_equal_the_tokenizer():
    for text in ODD_TEXTS:
        assert np.frombuffer(word_ids(tokenizer_path()).text(text), "<u4").tolist() == encoded(text)


def test_pieces_and_sequences_are_whole(documents):
    docs = documents([(i, text) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id")])
    rows = packing.pack_documents(docs, tokenizer_path(), limit=64).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in [*enumerate(ODD_TEXTS), (None, "no id")]:
        ids = np.array([*encoded(text), 1], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in pieces] == [
            (k, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes())) for k, at in enumerate(range(0, len(ids), 64))]
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_best_two_fit_is_close_to_the_lower_bound():
    sizes = np.random.default_rng(1).integers(1, 600, 5000)
    sequence, offset = packing.best_two_fit(sizes, 1000)
    filled = np.bincount(sequence, sizes)
    assert filled.max() <= 1000 and (filled > 0).all()
    assert len(filled) <= 1.01 * sizes.sum() / 1000 + 1
    assert all(sorted(offset[sequence == s])[0] == 0 for s in range(20))


def test_a_shortest_piece_gives_way_to_two_that_fit_better():
    sequence, _ = packing.best_two_fit(np.array([60, 30, 20, 18]), 100)
    assert np.bincount(sequence, [60, 30, 20, 18]).max() == 98


def test_secrets_equal_plain_search_and_check_sums():
    good = "ghp_" + "x" * 30 + secrets.checksum("x" * 30)  # a made-up token with a right checksum
    text = (f"é Password = 'hunter2hunter2' token:short secret=token=abcdefghijkl AKIA{'Z9' * 8} {'0af' * 9} "
            f"{good} ghp_{'y' * 36} api_key=\"{'q' * 12}\" paſsword=abcdefghijklmn")
    found = secrets.find_secrets(text)
    plain = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
    assert [s[:2] for s in found if s[2] == "assign"] == [m.span() for m in plain.finditer(text) if len(m[2]) >= 12]
    assert [s[:2] for s in found if s[2] == "access"] == [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text)]
    assert [text[s:e] for s, e, kind in found if kind == "hex"] == ["0af" * 9]
    assert [text[s:e] for s, e, kind in found if kind == "github"] == [good]


def test_secret_spans_keep_every_row(documents):
    rows = secrets.secret_spans(documents([(1, None), (2, ""), (None, "token=abcdefghijklmnop"), (2, "x")])).collect()
    assert sorted(len(r.found) for r in rows) == [0, 0, 0, 1]


def test_length_histogram_answers_every_limit(documents):
    texts = [*ODD_TEXTS, "same words", "same words"]
    found = lengths.length_histogram(lengths.token_lengths(documents(list(enumerate(texts))), tokenizer_path()))
    sizes = sorted(len(encoded(t)) for t in texts)
    for row in found.collect():
        assert row.documents == sizes.count(row.length)
        assert row.documents_from == sum(s >= row.length for s in sizes)
        assert row.truncated_tokens == sum(min(s, row.length) for s in sizes)
        assert row.share_upto == pytest.approx(sum(s <= row.length for s in sizes) / len(sizes))
    assert lengths.truncated_total(found, 7) == sum(min(s, 7) for s in sizes)
    assert lengths.length_quantile(found, 0.5) == sizes[(len(sizes) + 1) // 2 - 1]


def test_quality_learns_and_scores_every_text(spark, documents):
    made = np.random.default_rng(2)
    words = ["river", "stone", "walk", "light", "green", "under", "table", "seven"]
    good = [(i, " ".join(made.choice(words, 30)) + ".") for i in range(0, 300, 2)]
    poor = [(i, "!! ".join(made.choice(words, 30)).upper()) for i in range(1, 300, 2)]
    docs = documents([*good, *poor, (900, None), (901, "")])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(5, None), (None, 1)], "doc_id bigint, quality int")
    weights = quality.train(docs, labels)
    scored = {r.doc_id: r for r in quality.score(docs, weights).withColumn("held_out", quality.held_out()).collect()}
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored.values())
    held = [r for i, r in scored.items() if i < 300 and r.held_out]
    assert all((r.score >= 0.3) == (r.doc_id % 2 == 0) for r in held) and len(held) > 30
    assert quality.keep_good(docs, weights).columns == docs.columns


def test_quality_tells_the_order_of_plain_words():
    made = np.random.default_rng(8)
    phrases = ["the river runs below", "a green light over", "seven stones under every", "we walk home before"]
    texts = [" ".join(made.permutation(phrases)) for _ in range(400)]
    mixed = [" ".join(made.permutation(t.split())) for t in texts]
    found = [quality.features(t) for t in [*texts, *mixed]]
    labels = np.repeat([1, 0], 400)
    known = np.arange(800) % 4 > 0
    weights = quality.learn([f for f, k in zip(found, known) if k], labels[known])
    right = [(quality.probability(weights, f) >= 0.5) == label for f, label, k in zip(found, labels, known) if not k]
    assert np.mean(right) > 0.95


def test_empty_tables(spark, documents):
    none = documents([(1, "x")]).where("doc_id = 2")
    path = tokenizer_path(os.environ.get("TOKENIZER_DIR"))
    assert packing.pack_documents(none, path).count() == 0
    assert lengths.length_histogram(lengths.token_lengths(none, path)).count() == 0
    assert secrets.secret_spans(none).count() == 0
    weights = quality.train(none, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert not weights.any() and quality.score(none, weights).count() == 0
