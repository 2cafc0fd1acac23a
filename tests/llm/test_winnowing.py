import random

import pytest

from skyfold.llm.winnowing import hashes, likeness, readable, winnow


def chosen(spark, texts, **sizes):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = winnow(docs, "text", "fingerprint", **sizes).select("doc_id", readable("fingerprint").alias("f"))
    return [[(h, int(at)) for h, at in (p.split("@") for p in r.f.split())] for r in found.orderBy("doc_id").collect()]


@pytest.mark.parametrize("gram_words, window", [(3, 4), (1, 1), (2, 7), (4, 3)])
def test_smallest_of_each_window_with_rightmost_ties(spark, gram_words, window):
    """Window 1 gives every gram's hash, from which the choice is made again by hand."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab c dd É".split(), k=rng.randrange(1, 60))) for _ in range(60)]
    every = chosen(spark, texts, gram_words=gram_words, window=1)
    for grams, found in zip(every, chosen(spark, texts, gram_words=gram_words, window=window)):
        windows = [grams[i:i + window] for i in range(max(1, len(grams) - window + 1))]
        least = [min(w, key=lambda g: (int(g[0], 16), -g[1])) for w in windows]
        assert found == list(dict.fromkeys(least))


def test_grams_and_odd_texts(spark):
    texts = [None, "", " \n", "One", "one two", "the same three words The  same\nthree", "漢字かな", "w " * 100_000]
    found = chosen(spark, texts, gram_words=3, window=1)
    assert [len(f) for f in found] == [0, 0, 0, 1, 1, 5, 2, 99_998]
    assert found[5][0][0] == found[5][4][0] and [at for _, at in found[5]] == list(range(5))
    assert chosen(spark, texts, gram_words=3, window=4)[7][-1][1] == 99_997


def test_shared_passages_are_found(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    passage = " ".join(word() for _ in range(6))
    texts = [" ".join([*(word() for _ in range(rng.randrange(40))), passage, *(word() for _ in range(rng.randrange(40)))]) for _ in range(40)]
    found = chosen(spark, texts)
    assert all({h for h, _ in a} & {h for h, _ in b} for a, b in zip(found, found[1:]))


def test_likeness(spark):
    pairs = [("a b c d e f g h", "A b c d e f  g h"), ("a b c d e f g h", "i j k l m n o p"), (None, ""), ("a", None)]
    docs = winnow(winnow(spark.createDataFrame(pairs, "one string, other string"), "one", "f"), "other", "g")
    assert [r[0] for r in docs.select(likeness(hashes("f"), hashes("g"))).collect()] == [1.0, 0.0, 1.0, 0.0]
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and plan.count("regexp_extract_all") == 2
    assert winnow(docs.limit(0), "one", "h").collect() == []
