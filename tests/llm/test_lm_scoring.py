"""The word count model against plain counting, the attention model against a slow reading of it."""

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dexlens.llm import lm_model as M
from dexlens.llm import lm_scoring
from dexlens.llm.bpe import read_ranks
from dexlens.llm.lm_scoring import WordIds, opening_ids, score_texts, text_windows, word_chances
from tests.llm.rows import documents, odd_rows, prose


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_counts_and_base_scores(spark, ranks):
    rng = random.Random(6)
    rows = [(i, prose(rng, "en", rng.randint(1, 120)), "en", "s") for i in range(150)] + odd_rows(rng)
    docs = documents(spark, rows).selectExpr("*", "'x' as id", "1 as word")
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    got = {r.doc_id: r for r in score_texts(docs, learn, ranks).collect()}
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in rows}
    counts = Counter(t for i, ts in tokens.items() if zlib.crc32(str(i).encode()) % 10 for t in ts)
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for i, ts in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in ts)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ts), sum(counts[t] > 0 for t in ts), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0


def test_no_training_texts_and_no_rows(spark, ranks):
    docs = documents(spark, [(1, "a b", None, None), (2, None, None, None)])
    got = {r.doc_id: r for r in score_texts(docs, F.lit(False), ranks).collect()}
    assert [got[i].n_tokens for i in (1, 2)] == [3, 1] and got[1].train_tokens == 0
    assert math.isclose(got[2].base_score, 0.0, abs_tol=1e-9)
    assert score_texts(docs.where("false"), F.lit(True), ranks).count() == 0


def test_texts_are_moved_once_and_never_stored(spark, ranks, monkeypatch, capsys):
    kept, stored = [], lm_scoring.stored
    monkeypatch.setattr(lm_scoring, "stored", lambda df, name: kept.extend(df.columns) or stored(df, name))
    monkeypatch.setattr(lm_scoring, "FREQUENT", 5)
    monkeypatch.setattr(lm_scoring, "CHUNK_TEXTS", 10)
    rng = random.Random(7)
    docs = documents(spark, [(i, prose(rng, "en", 40) + " end" * (i % 3), "en", "s") for i in range(60)])
    scored = score_texts(docs, F.col("doc_id") % 10 != 0, ranks)
    assert len(scored.collect()) == 60 and kept and "text" not in kept
    scored.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    assert final.count("ReusedExchange") == 1 and final.count("REPARTITION_BY_COL") == 2


def test_counts_add_up_over_the_parts_that_a_task_hands_on(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "HELD_WORDS", 3)
    texts = [("a b b", True), ("b C", False), ("d e f a", True), (None, True), ("c", False), ("", False)]
    rows = spark.createDataFrame(texts, "text string, learn boolean").coalesce(1)
    got = {r.word: (r["count"], r.seen) for r in lm_scoring.count_words(rows).collect()}
    assert got == {"a": (2, 2), "b": (2, 3), "c": (0, 2), "d": (1, 1), "e": (1, 1), "f": (1, 1)}


def test_words_encoded_at_once_keep_their_own_ids(ranks):
    """White space beyond ASCII belongs to words and must not join two of them."""
    for words in ([], [b"one"], [b"one", b"2", b"...", "\u00e9t\u00e9".encode()], ["a\u00a0".encode(), "\u2003".encode(), b"b", "c\u3000d".encode()]):
        ids = WordIds(ranks)
        assert ids.of_all(words).tolist() == [i for w in words for i in ids[w].tolist()]


def test_very_long_words_keep_their_bytes(ranks):
    pieces, ids = {rank: token for token, rank in ranks.items()}, WordIds(ranks)
    for word in ("\u00a0" * 300_000 + "x", "ab" * 200_000, "\u3000a" * 50_000):
        assert b"".join(pieces[i] for i in ids[word.encode()].tolist()) == f" {word}".encode()


def small_model():
    """Ids that follow one another in a fixed order, which only the context tells."""
    rng = np.random.default_rng(1)
    windows = (rng.integers(0, 40, 500)[:, None] + 7 * np.arange(M.WINDOW + 1)) % 40
    return M.train(M.fresh_model(np.full(41, 100.0), np.arange(41) % 3 != 1), windows, steps=150)


def test_each_id_is_scored_once_with_its_context():
    model = small_model()
    w, rng = model.weights, np.random.default_rng(2)
    lengths = np.array([1, 5, M.WINDOW, M.WINDOW + 1, 200, 3])
    ids = np.concatenate([[*((rng.integers(40) + 7 * np.arange(n - 1)) % 40), model.end] for n in lengths]).astype(int)
    logs, opening = M.Scorer(model).score(ids, lengths, batch=4)
    got, opened = (np.add.reduceat(x, np.cumsum(lengths) - lengths) for x in (logs, opening))
    for text, score, opens in zip(np.split(ids, np.cumsum(lengths)[:-1]), got, opened):
        given, want, want_opening = [model.end, *text[:-1]], 0.0, 0.0
        for i, wanted in enumerate(text):
            window = 0 if i < M.WINDOW else 1 + (i - M.WINDOW) // M.STRIDE
            x = w["ids"][given[window * M.STRIDE : i + 1]]
            x = x + w["places"][: len(x)]
            attention = np.exp((x[-1] @ w["query"]) @ (x @ w["key"]).T / np.sqrt(M.WIDTH))
            h = x[-1] + attention / attention.sum() @ (x @ w["value"])
            groups = np.exp(h @ w["group"] + w["group_bias"])
            members = np.exp(h @ w["member"] + w["member_bias"]).reshape(M.GROUPS, M.MEMBERS)
            chances = (groups / groups.sum())[:, None] * members / members.sum(axis=1, keepdims=True)
            want += np.log10(chances.ravel()[model.classes[wanted]]) + model.log_share[wanted]
            want_opening += np.log10(chances[: M.OPENING].sum())
        assert math.isclose(score, want, rel_tol=1e-3, abs_tol=1e-3)
        assert math.isclose(opens, want_opening, rel_tol=1e-3, abs_tol=1e-3)
    assert got[4] > 200 * np.log10(1 / 40) * 0.5


def test_gradients():
    rng = np.random.default_rng(3)
    w = {k: v.astype(np.float64) for k, v in M.fresh_model(rng.integers(1, 9, 600).astype(float), np.arange(600) % 2 == 0).weights.items()}
    given, wanted = rng.integers(0, 30, (4, M.WINDOW)), rng.integers(0, M.CLASSES, (4, M.WINDOW))
    _, gradients = M.loss_and_gradients(w, given, wanted)
    for name, g in gradients.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        losses = []
        for change in (1e-5, -2e-5):
            w[name][at] += change
            losses.append(M.loss_and_gradients(w, given, wanted)[0])
        w[name][at] += 1e-5
        assert math.isclose((losses[0] - losses[1]) / 2e-5, g[at], rel_tol=1e-3), name


def test_very_low_attention_scores_give_finite_results():
    model = M.fresh_model(np.full(41, 100.0), np.arange(41) % 3 != 1)
    model.weights["query"], model.weights["key"] = -200 * np.eye(M.WIDTH, dtype=np.float32), 200 * np.eye(M.WIDTH, dtype=np.float32)
    ids = np.arange(60) % 40
    assert all(np.isfinite(x).all() for x in M.Scorer(model).score(ids, np.array([60])))
    loss, gradients = M.loss_and_gradients(model.weights, ids[None, : M.WINDOW], model.classes[ids[None, 1 : M.WINDOW + 1]])
    assert np.isfinite(loss) and all(np.isfinite(g).all() for g in gradients.values())


def test_class_shares_sum_to_one():
    opens = np.arange(5000) % 3 == 0
    classes, shares = M.id_classes(np.random.default_rng(4).integers(0, 500, 5000).astype(float), opens)
    assert ((classes < M.OPENING * M.MEMBERS) == opens).all()
    assert np.allclose(np.bincount(classes, 10**shares, minlength=M.CLASSES), 1)


def test_every_id_is_scored_with_sixteen_before_it():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 50, 400).astype(float)
    scorer = M.Scorer(M.fresh_model(counts, np.arange(400) % 2 == 1))
    ids, length = rng.integers(0, 399, 100), np.array([100])
    plain, _ = scorer.score(ids, length)
    for place in range(16, 100):
        changed = ids.copy()
        changed[place - 16] = (ids[place - 16] + 1) % 399
        assert scorer.score(changed, length)[0][place] != plain[place], place


def test_words_and_the_end_share_one():
    """Over a vocabulary of four subwords, every word of up to seven and the end, after a context."""
    ranks = {b" ": 0, b"a": 1, b" b": 2, b"c": 3}
    opens = opening_ids(ranks)
    assert opens.tolist() == [True, False, True, False, True]
    rng = np.random.default_rng(5)
    model = M.fresh_model(np.array([30.0, 4, 20, 3, 25]), opens, spread=0.3)
    windows = np.array([[4, *rng.choice(5, M.WINDOW, p=[0.4, 0.05, 0.3, 0.05, 0.2])] for _ in range(300)])
    scorer = M.Scorer(M.train(model, windows, steps=60))
    words = [np.array([first, *rest]) for n in range(7) for first in (0, 2) for rest in itertools.product((1, 3), repeat=n)]
    pieces = [*words, np.array([4])]
    for context in ([], [0], [5, 1, 40]):
        texts = [[*context, w, len(words)] for w in range(len(words))] + [[*context, len(words)]]
        lengths = np.array([len(t) for t in texts])
        logs = word_chances(scorer, np.concatenate(texts), lengths, pieces)
        at = np.cumsum(lengths) - lengths + len(context)
        assert 0.999 < (10 ** logs[at]).sum() < 1.0001


def test_windows_grow_with_the_texts(ranks):
    ids = WordIds(ranks)
    found = [len(list(text_windows([b"word"] * n, ids, 7))) for n in (0, 1, 1000, 1023, 1024, 5000)]
    assert found == [1, 1, 32, 32, 33, 157]
    assert all(len(w) == M.WINDOW + 1 for w in text_windows([b"word"] * 1500, ids, 7))


def test_training_reads_every_id_of_a_text(ranks):
    ids, end = WordIds(ranks), max(ranks.values()) + 1
    for n in (0, 1, 30, 31, 32, 33, 2500):
        words = [f"w{i}".encode() for i in range(n)]
        text = [end, *itertools.chain.from_iterable(ids[w].tolist() for w in words), end]
        windows = text_windows(words, ids, end).tolist()
        followed = {pair for w in windows for pair in itertools.pairwise(w)}
        assert followed >= set(itertools.pairwise(text))


def test_all_rows_come_once_before_any_comes_again():
    batches = M.shuffled_batches(300, 128, np.random.default_rng(0))
    first = np.concatenate([next(batches) for _ in range(3)])
    assert len(set(first[:300].tolist())) == 300
