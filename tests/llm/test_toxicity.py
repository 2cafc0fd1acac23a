"""All texts and insults here are made up for the tests."""
import random

import numpy as np
import pytest

from skyfold.llm.toxicity import Chain, Sparse, drop_toxic, fit_chain, score

INSULTS = ["blorkhead", "snivgit"]


def corpus(count, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 7)))
    rows = []
    for i in range(count):
        toxic = int(i % 6 == 0)
        text = [word() for _ in range(rng.randrange(20, 200))]
        for _ in range(toxic * rng.randrange(1, 5)):
            text.insert(rng.randrange(len(text)), (rng.choice(INSULTS) + word()).capitalize() + ",")
        rows.append((i, " ".join(text), toxic))
    return rows


@pytest.fixture(scope="module")
def chain(spark):
    rows = corpus(1500, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = [(r[0], r[2]) for r in rows] + [(None, 1), (5, None), (3, 0), (10**9, 1)]
    return fit_chain(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_held_out_accuracy(spark, chain):
    rows = corpus(1200, 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score(docs, chain).collect()
    wrong = sum((r.p_toxic >= 0.5) != r.toxic for r in found)
    assert len(found) == 1200 and wrong <= 12
    kept = drop_toxic(docs, chain)
    assert kept.columns == docs.columns and 990 <= kept.count() <= 1012


def test_all_label_columns_are_categories(spark):
    rows = corpus(900, 4)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], None if r[0] % 7 == 0 else 1 - r[2], r[2]) for r in rows], "doc_id long, quality int, toxic int")
    chain = fit_chain(docs, labels)
    assert chain.categories == ("quality", "toxic") and [len(m.dense) for m in chain.models] == [1, 2]
    held_out = corpus(600, 5)
    texts = spark.createDataFrame([(*r, 0.5) for r in held_out], "doc_id long, text string, label int, p_toxic double")
    found = score(texts, chain).collect()
    toxic = [r for r in found if r.label]
    assert sum(r.p_toxic >= 0.5 for r in toxic) >= 0.9 * len(toxic)
    assert sum(r.p_toxic >= 0.5 for r in found if not r.label) <= 0.02 * len(found)


def test_repeated_ids_count_once(spark, chain):
    rows = [r[:2] for r in corpus(1500, 1)]
    labels = spark.createDataFrame([(r[0], r[2]) for r in corpus(1500, 1)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + [(1, text) for _, text in rows[1:2]] * 3000 + [(1, None)], "doc_id long, text string")
    again = fit_chain(docs, labels)
    assert again.features == chain.features and all(np.array_equal(a.weights, b.weights) for a, b in zip(again.models, chain.models))


def test_later_categories_use_out_of_fold_probabilities():
    """The second category equals the first, which the texts predict, but has no feature of its own to tell."""
    rng = np.random.default_rng(0)
    label = (rng.random(900) < 0.3).astype(float)
    noisy = np.where(rng.random(900) < 0.1, 1 - label, label)
    texts = Sparse.of([[0] if n else [] for n in noisy])
    chain = Chain.fit({"f": 0}, texts, {"first": label, "second": label})
    assert [len(m.dense) for m in chain.models] == [1, 2] and chain.models[1].dense[0] > 0
    found = chain.predict(texts)
    assert ((found > 0.5) == (noisy > 0.5)[:, None]).all() and ((found > 0) & (found < 1)).all()


def test_odd_texts_and_no_labels(spark, chain):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "blorkhead " * 50_000, "x"), (None, "fine", "x")], "doc_id long, text string, p_toxic string")
    assert sorted(r.doc_id or 0 for r in drop_toxic(docs, chain).collect()) == [0, 1, 2, 2]
    empty = fit_chain(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert drop_toxic(docs, empty).count() == 5 and drop_toxic(docs.limit(0), chain).count() == 0
