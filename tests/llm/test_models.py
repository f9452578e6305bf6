"""The language model and vector search against brute force; classifiers by held-out accuracy."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmix.llm import language_id, quality
from shelfmix.llm import top_k as search
from shelfmix.llm.jobs import held_out
from shelfmix.llm.language_id import identify_languages
from shelfmix.llm.language_model import score_texts
from shelfmix.llm.quality import fit_quality, score_quality
from shelfmix.llm.top_k import top_k
from tests.llm.samples import documents
from tests.llm.samples import texts as made_up_texts


@pytest.mark.parametrize("made_up", [True, False])
def test_scores_follow_the_smoothed_bigrams(spark, odd_dir, made_up):
    docs = documents(spark) if made_up else spark.read.parquet(f"{odd_dir}/documents.parquet")
    train = F.col("doc_id") % 3 != 0
    result = score_texts(docs, train, prior=50.0).collect()
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
    texts = [(i, tokens(t)) for i, t in docs.select("doc_id", "text").collect()]
    learnt = [t for i, t in texts if i is not None and i % 3]
    words, pairs, histories = Counter(w for t in learnt for w in t), Counter(p for t in learnt for p in zip([0, *t], t)), Counter(h for t in learnt for h in [0, *t[:-1]])
    total = sum(words.values())
    single = lambda w: (words[w] + 1) / (total + len(words) + 1)

    def both(h, w):
        seen = histories[h]
        return (pairs[h, w] + 50 * single(w)) / (seen + 50)

    expected = sorted((i is None, i or 0, len(t), sum(words[w] > 0 for w in t), total, sum(math.log10(single(w)) for w in t), sum(math.log10(both(*p)) for p in zip([0, *t], t))) for i, t in texts)
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in result)
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    assert np.allclose([g[5:] for g in got], [e[5:] for e in expected])


def test_every_history_is_a_distribution(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "b b"), (3, "a"), (4, "b"), (5, "new"), (6, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") <= 2, prior=2.0).collect()}
    after = {i: scores[i] for i in (3, 4, 5, 6)}
    assert all(s < 0 for s in after.values())
    # First tokens: a, b, an unseen word (one share of the unknown), or the end at once.
    single = {"a": 3 / 11, "b": 4 / 11, "end": 3 / 11, "new": 1 / 11}
    first = {w: (c + 2 * single[w]) / 4 for w, c in (("a", 1), ("b", 1), ("end", 0), ("new", 0))}
    assert math.isclose(sum(first.values()), 1)
    assert math.isclose(after[6], math.log10(first["end"]))


@pytest.mark.parametrize("block", [4096, 37])
def test_top_k(spark, odd_dir, block, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", block)
    given = spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding")
    size = len(given.where("embedding is not null").first()[1])
    made = [(10**6, [0.5] * size), (10**6 + 1, [0.5] * size), (10**6 + 50, [-0.5] * size), (7, None), (10**6 + 2, [None] + [0.1] * (size - 1)), (10**6 + 3, [float("nan")] * size),
            (10**6 + 100, [float("inf")] * size), (None, [0.5] * size), (10**6 + 150, [0.0] * size), (2 * 10**6, [0.1, 0.2]), (2 * 10**6 + 1, [0.3, -0.2]), (10**6 + 4, [])]
    df = given.union(spark.createDataFrame(made, given.schema)).withColumn("score", F.lit("clash"))
    vectors = [(i, tuple(math.floor(256 * x) for x in v)) for i, v in df.select("vec_id", "embedding").collect()
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for q, a in {(i, v) for i, v in vectors if i % 50 == 0}:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q and len(a) == len(b))
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)]
    got = [tuple(r) for r in top_k(df, F.col("vec_id") % 50 == 0).collect()]
    assert sorted(got) == sorted(expected)
    assert top_k(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_top_k_with_a_repeated_query_id(spark):
    """All rows with the query's id score highest, and none takes a neighbour's place."""
    made = [(50, [9.0]), (50, [9.0]), (50, [8.0]), *[(i, [i / 8]) for i in range(1, 8)]]
    df = spark.createDataFrame(made, "vec_id long, embedding array<double>").coalesce(1)
    got = top_k(df, (F.col("vec_id") == 50) & (F.col("embedding")[0] == 9), k=5).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [7, 6, 5, 4, 3]


def test_queries_are_searched_together_and_stop_early():
    """One call serves all queries, and the far larger part of the vectors stays unread once no better one can follow."""
    random = np.random.default_rng(5)
    vectors = np.concatenate([random.integers(200, 256, (300, 8)), random.integers(0, 20, (20_000, 8))]).astype(float)
    queries, ids = random.integers(1, 256, (700, 8)).astype(float), np.arange(len(vectors))
    vectors.flags.writeable = False
    scored = []
    product = search._keep_best
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(search, "_keep_best", lambda scores, *rest: (scored.append(scores.size), product(scores, *rest)))
        best, best_ids = search.nearest(queries, np.full(len(queries), 7), vectors, ids, 5)
    scores = queries @ vectors.T
    scores[:, 7] = -1
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert (best_ids == expected).all() and (best == np.take_along_axis(scores, expected, 1)).all()
    assert sum(scored) < scores.size / 4


def test_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    result = identify_languages(docs, docs.where(~held_out(5, 0))).join(docs.where(held_out(5, 0)), "doc_id")
    right = result.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and 0 <= right[1] <= right[2] <= 1
    odd = {r[0]: r[1] for r in identify_languages(documents(spark), docs).where("doc_id is not null").select("doc_id", "lang_pred").collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and odd[6] != "und"
    assert {r[0] for r in identify_languages(documents(spark), docs.limit(0)).select("lang_pred").collect()} == {"und"}


def test_quality(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out(5, 0)))).select("row.doc_id", "score")
    held = scored.join(labels.where(held_out(5, 0)), "doc_id").select("quality", "score").toPandas()
    assert ((held.score >= 0.3) == (held.quality == 1)).mean() > 0.95
    odd = documents(spark)
    result = score_quality(odd, fit_quality(odd, labels.limit(0)))
    assert result.count() == odd.count() and result.select("row.*").columns == odd.columns
    assert result.where("score not between 0 and 1 or score is null").count() == 0


def test_letter_frequencies_and_votes_equal_slow_ones():
    texts = [t or "" for t in made_up_texts() if len(t or "") < 3_000]
    letters = lambda text: [b if b > 127 or chr(b).isalpha() else 32 for b in re.sub("[A-Z]", lambda m: m[0].lower(), text).encode()]
    word = lambda x: x % 2**32

    def slow(text):
        found, seen = np.zeros(language_id.FEATURES), letters(text)
        for a, b, c in zip(seen, seen[1:], seen[2:]):
            if (a, b) != (32, 32):
                found[word(word(word(a * 0x9E3779B1) ^ word(b * 0x85EBCA6B)) * 31 ^ word(c * 0xC2B2AE35)) >> 19] += 1
        return found / max(1, np.linalg.norm(found))

    rows = np.array([slow(t) for t in texts])
    assert np.allclose(language_id.frequencies(pa.array(texts)), rows, atol=1e-6)
    langs = [("en", "de", "fr", "es", "fi")[i % 5] for i in range(len(texts))]
    model = language_id.Discriminator(rows.astype(np.float32), langs)
    margins = rows @ model.weights[:, :-1].T + model.weights[:, -1]

    def winner(group, names, margin):
        if len(names) == 1:
            return names[0]
        points = dict.fromkeys(names, 0.0)
        for (g, a, b), m in zip(model.pairs, margin):
            if g == group:
                points[a if m > 0 else b] += 1
                points[a] += 1e-3 * math.tanh(m)
                points[b] -= 1e-3 * math.tanh(m)
        return max(names, key=points.get)

    expected = []
    for margin in margins:
        family = winner(None, [*model.members], margin)
        expected.append(winner(family, model.members[family], margin))
    assert model.predict(pa.array(texts))[0] == expected


def test_text_statistics_and_rules_equal_slow_ones(spark):
    texts = made_up_texts()

    def slow(text):
        text = text or ""
        words, lines, size = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if x], max(1, len(text.encode()))
        if not words:
            return [0.0] * len(quality.STATISTICS)
        count = lambda test: sum(c < "\x80" and test(c) for c in text)
        mark = lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:'\"?-"
        return [math.log1p(len(words)), len("".join(words).encode()) / len(words), count(str.isupper) / size, count(mark) / size, count(str.isdigit) / size,
                count(".?!".__contains__) / len(words), len(words) / len(lines), len(set(words)) / len(words), 1 - len(set(lines)) / len(lines)]

    rows = np.array([slow(t) for t in texts])
    assert np.allclose(quality.text_statistics(pa.array(texts)), rows)
    rng = np.random.default_rng(4)
    sample = rng.random((600, rows.shape[1])) * rows.max(0)
    model = quality.RuleEnsemble(sample, (sample[:, 0] > np.median(sample[:, 0])).astype(float), trees=5)
    logits = [model.constant + sum(w for rule, w in model.rules if all((row[i] > t) == above for i, above, t in rule)) for row in rows]
    scored = score_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).select("row.doc_id", "score").collect()
    assert model.rules and np.allclose([score for _, score in sorted(scored)], 1 / (1 + np.exp(-np.array(logits))))


def test_empty_tables(spark):
    docs = documents(spark).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_texts(docs, F.col("doc_id") > 1).count() == identify_languages(docs, docs).count() == score_quality(docs, fit_quality(docs, labels)).count() == 0
