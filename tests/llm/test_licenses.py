import random
import re

from skyfold.llm import licenses
from skyfold.llm.licenses import NOTICES, PHRASES, license_report

PARTS = ["gnu", "General", "PUBLIC", "license", "License.", "apache", "cc", "by", "BY-", "mit", "MIT-license", "é", "mité", "\n", "_", "42", "GNU General Public License", "CC BY"]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({l for _, l in places}))


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(2)
    texts = [None, "", "mit license", "K İ", "apache license " * 20_000] + [" ".join(rng.choices(PARTS, k=rng.randrange(1, 40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(2, texts[2], "x")], "doc_id long, text string, label string")
    rows = license_report(docs.repartition(5)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(texts[r.doc_id]), texts[r.doc_id]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert license_report(docs.limit(0)).collect() == []


def test_notices_with_edits_are_found_and_chance_matches_are_not(spark):
    rng = random.Random(6)
    filler = lambda n: " ".join(rng.choices("of the software and to in license use this under with".split(), k=n))
    texts = []
    for notice in NOTICES.values():
        words = notice.split()
        if len(words) > 12:
            words[len(words) // 2:len(words) // 2] = ["some", "added", "words"]
            del words[3]
        texts.append(f"{filler(50)} {' '.join(words)} {filler(50)}")
    docs = spark.createDataFrame(list(enumerate([*texts, filler(5000)])), "doc_id long, text string")
    rows = {r.doc_id: r for r in license_report(docs).collect()}
    for i, label in enumerate(NOTICES):
        assert label in rows[i].labels.split(","), label
    assert rows[len(texts)].labels == "" and rows[len(texts)].score == 0


def test_words_with_a_forged_hash_are_rejected(spark, monkeypatch):
    """The templates get the hash of other words, as if the two collided."""
    real = licenses.template_grams
    forged = int(licenses.gram_hashes([b"plain", b"words"])[0])
    monkeypatch.setattr(licenses, "template_grams", lambda *given: real(*given).selectExpr("template", "label", "exact", "grams", "place", f"{forged}L as known", "run"))
    docs = spark.createDataFrame([(1, "some plain words, plain words")], "doc_id long, text string")
    row = license_report(docs).first()
    assert (row.n_words, row.n_base, row.labels) == (5, 0, "")
