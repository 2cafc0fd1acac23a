import hashlib
import random
import re

import pytest

from skyfold.llm.decontaminate import cut_leaks, drop_leaked, leak_report

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(text, items, size):
    """All windows tried at every word."""
    words, hit, found = re.findall(WORD, lower(text)), set(), set()
    for item_id, item in items:
        own = re.findall(WORD, lower(item))
        length = min(size, len(own))
        for window in {tuple(own[i:i + length]) for i in range(len(own) - length + 1)} if own else ():
            for at in range(len(words) - length + 1):
                if tuple(words[at:at + length]) == window:
                    hit |= set(range(at, at + length))
                    found.add("" if item_id is None else str(item_id))
    return len(words), hit, hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), len(found)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice(["a", "B", "é", "É", "c3"]) + rng.choice([" ", ", ", "\n", "-", "\x00", "\x7f"]) for _ in range(n))
    items = [(i, text(rng.randrange(5, 12))) for i in range(25)] + [(3, "one more of item 3"), (None, "no id here now"), (40, "É"), (41, None), (42, ". ,"), (43, "c3 c3"), (43, "c3 c3")]
    texts = [None, "", " . ", "é", "É", "É é", "One more: of ITEM 3", "there is no id here now.", "a " * 3000] + [text(rng.randrange(60)) for _ in range(80)]
    docs = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(7, texts[7], "x", 1), (None, texts[6], None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, words string, row int").repartition(5)
    return docs, items, frame, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_hits_equal_a_plain_search(tables, broadcast_bytes):
    docs, items, frame, benchmark = tables
    rows = leak_report(frame, benchmark, window_words=5, broadcast_bytes=broadcast_bytes).collect()
    expected = []
    for doc_id, text, *_ in docs:
        n_words, hit, digest, n_items = plain(text, items, 5)
        expected.append((doc_id, n_words, len(hit), n_items, digest, bool(hit)))
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert 0 < sum(r.contaminated for r in rows) < len(rows)


def test_empty_tables(tables):
    docs, _, frame, benchmark = tables
    assert leak_report(frame.limit(0), benchmark).collect() == []
    rows = leak_report(frame, benchmark.limit(0)).collect()
    assert len(rows) == len(docs) and not any(r.contaminated or r.n_items for r in rows)


def test_documents_and_spans_are_removed(tables):
    docs, items, frame, benchmark = tables
    kept = drop_leaked(frame, benchmark, window_words=5)
    assert kept.columns == frame.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((d for d in docs if not plain(d[1], items, 5)[1]), key=str)
    cut = cut_leaks(frame, benchmark, window_words=5)
    assert cut.columns == frame.columns
    expected = []
    for doc_id, text, *rest in docs:
        _, hit, *_ = plain(text, items, 5)
        pieces = re.findall(f"[^{OTHER}]+[{OTHER}]*", text or "")
        left = re.match(f"[{OTHER}]*", text or "")[0] + "".join(p for i, p in enumerate(pieces) if i not in hit)
        expected.append((doc_id, text if text is None else left, *rest))
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(expected, key=str)
