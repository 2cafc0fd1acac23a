import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from skyfold.llm import phrases
from skyfold.llm.phrases import as_block, collocations, frequent_phrases, phrase_counts


def plain(docs, min_count, longest, top):
    """Every phrase counted by its text."""
    counts, totals, result = Counter(), Counter(), []
    for _, lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    candidates = [key for key, n in counts.items() if len(key) > 2 and n >= min_count]
    inside = {}
    for lang, *words in candidates:
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i:i + size])
                inside[part] = max(inside.get(part, 0), counts[(lang, *words)])
    for lang in totals:
        rows = []
        for key in candidates:
            if key[0] == lang and inside.get(key, 0) < counts[key]:
                parts = [(counts[key[:k + 1]], counts[(lang, *key[k + 1:])]) for k in range(1, len(key) - 1)]
                score, _, (left, right) = min((1000 * counts[key] * totals[lang] // (l * r), k, (l, r)) for k, (l, r) in enumerate(parts))
                rows.append((-score, -counts[key], " ".join(key[1:]).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up(rng, n):
    words = ["a", "B", "é", "É", "x\x00", "a-b", "New York", "of the best", "to be or not to be"]
    return "".join(rng.choice(words) + rng.choice(["  ", " ", " ", "\t", " ", ", ", ".\r\n", "\x0b"]) for _ in range(n))


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(5)
    docs = [(i, rng.choice(["en", "de", None]), made_up(rng, rng.randrange(80))) for i in range(150)]
    docs += [(200, "en", None), (201, "xx", ""), (202, "en", "to be " * 3000), (3, "en", "a a a a a a"), (None, "yy", "q r " * 9), (204, "", " .. ")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, lang string, text string, n int, phrase string").repartition(5)
    rows = collocations(frame, min_count=6, top=40).collect()
    assert sorted(tuple(r)[:8] for r in rows) == plain(docs, 6, 5, 40)
    texts = {d[0]: d[2] for d in docs if d[0] != 3}
    for r in rows:
        if r.doc_id in texts:
            words = re.findall("[^ \t\n-\r.,;:!?]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
            assert " ".join(words[r.first_word:r.first_word + len(r.phrase.split(" "))]) == r.phrase
    assert collocations(frame.limit(0)).collect() == []


def test_colliding_fingerprints_are_told_apart(monkeypatch):
    rng = random.Random(1)
    text = " ".join(rng.choices("abcdefgh", k=500)).encode()
    monkeypatch.setattr(phrases, "mixed", lambda values: values % np.uint64(3))
    block = as_block([text], "en")
    for size in (1, 2, 3):
        words = text.decode().split()
        expected = Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
        found = [(tuple(words[at:at + size]), n) for at, n in phrase_counts(block, size, np.full(4096, 255, np.uint8))]
        assert len(found) == len(expected) and dict(found) == expected


def test_places_of_phrases_with_any_id(spark, capsys):
    ids = [-2**63, 2**63 - 1, 0, None]
    frame = spark.createDataFrame([(i, f"l{n}", f"one, two w{n} w{n}") for n, i in enumerate(ids)], "doc_id long, lang string, text string")
    found = frequent_phrases(frame, min_count=2)
    assert sorted(tuple(r) for r in found.where("words > 0").collect()) == [(f"l{n}", 1, f"w{n}", 2, i, 2) for n, i in enumerate(ids)]
    found.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_phrases_are_handed_over_in_small_batches(monkeypatch):
    monkeypatch.setattr(phrases, "ROWS_AT_ONCE", 50)
    texts = [" ".join(f"w{i}" for i in range(start, start + 300)) for start in (0, 200)]
    documents = pa.record_batch({"id": [1, 2], "lang": ["en", "en"], "text": texts})
    found = list(phrases.phrase_batches(iter([documents]), 2, np.full(4096, 255, np.uint8)))
    assert max(batch.num_rows for batch in found) == 50
    counts = Counter({row["phrase"]: row["n"] for batch in found for row in batch.to_pylist() if row["words"]})
    runs = [text.split() for text in texts]
    assert counts == Counter(" ".join(words[i:i + size]) for words in runs for size in (1, 2) for i in range(len(words) - size + 1))
