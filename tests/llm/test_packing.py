import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyfold.llm.packing import WINDOW_TOKENS, Mixer, Sequences, pack
from skyfold.llm.tokens import tokenizer_file

NAME = "word_bpe_49k.json"


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_every_id_lies_in_one_piece_of_a_full_sequence(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))
    texts = [None, "", "It's a Test, isn't it?\x0b\x0cÉté İstanbul ΑΣ é  x y <|endoftext|>b 漢字 ½", "word " * 5000, "one two", "one two"]
    texts += [f"text {i} " * (i * 7 % 300) for i in range(200)]
    docs = spark.createDataFrame([(i, t, [None, "a", "b"][i % 3], 0) for i, t in enumerate(texts)], "doc_id long, text string, source string, lane int")
    rows = pack(docs.repartition(5), tokenizer_file(NAME)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    assert set(by_doc) == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 1], 0
        for row in sorted(by_doc[i], key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            at += row.length
            assert row.ids_crc32 == crc(ids[row.start:at])
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for row in sorted(pieces, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 2048 and at & (at - 1) == 0


def test_windows_keep_to_the_shares_and_carry_deficits():
    mixer, shares = Mixer(), {"a": 0.6, "b": 0.3, "c": 0.1}
    for source, share in shares.items():
        mixer.expect(source, share, 0.0)
        for n in range(3000):
            mixer.add(source, (source, 1000 + n % 5000), 1000 + n % 5000)
    sent = Counter()
    for number in range(1, 30):
        for source, tokens in mixer.window():
            sent[source] += tokens
        assert all(abs(sent[s] - number * shares[s] * WINDOW_TOKENS) < 6000 for s in shares)


def test_sources_without_a_share_come_last():
    mixer = Mixer()
    mixer.expect("named", 1.0, 0.0)
    mixer.expect("other", 0.0, 0.0)
    mixer.add("other", ("other",), 10)
    mixer.add("named", ("named",), 10 * WINDOW_TOKENS)
    assert [d for _ in range(2) for d in mixer.window()] == [("named",), ("other",)] and not mixer.waiting


@pytest.mark.parametrize("tokens", [0, 1, 7, 64, 1000, 2048, 5000])
def test_the_end_needs_no_padding(tokens):
    sequences = Sequences(3, 2048)
    pieces = [*sequences.add(1, np.arange(tokens, dtype="<u2")), *sequences.end()]
    assert sum(p[2] for p in pieces) == tokens
    lengths = Counter()
    for p in pieces:
        lengths[p[5]] += p[2]
    assert all(n & (n - 1) == 0 for n in lengths.values())


def test_given_shares_hold_in_every_window_until_a_source_runs_out(spark):
    """Nine tenths of the tokens are in one source, which is to have half of each window."""
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = 60 * lanes
    docs = spark.range(10 * number).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.hash("id") % 500 + 1500).cast("int")).alias("text"), F.when(F.col("id") < number, "b").otherwise("a").alias("source"))
    windows, left = defaultdict(Counter), Counter()
    for row in pack(docs, tokenizer_file(NAME), {"a": 1.0, "b": 1.0}).collect():
        source = "b" if row.doc_id < number else "a"
        lane, sequence = row.sequence_id >> 32, row.sequence_id & 0xFFFFFFFF
        windows[lane, sequence * 2048 // WINDOW_TOKENS][source] += row.length
        left[lane] += row.length * (source == "b")
    assert len(left) == lanes
    mixed = 0
    for (lane, _), tokens in sorted(windows.items()):
        left[lane] -= tokens["b"]
        if left[lane] > 0:
            mixed += 1
            assert 0.45 < tokens["a"] / tokens.total() < 0.55
        # In the last window with both, the rest of b is less than its share.
        assert tokens["b"] < 0.55 * WINDOW_TOKENS
    assert mixed >= lanes


def test_given_shares_and_an_empty_table(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a few words here").alias("text"), (F.col("id") % 3).alias("source"))
    assert pack(docs, tokenizer_file(NAME), {"0": 3.0, "1": 1.0}).agg(F.sum("length")).first()[0] == 1500
    # Source 2 has no share, so within a lane its pieces come after all others.
    by_lane = defaultdict(list)
    for row in pack(docs, tokenizer_file(NAME), {"0": 3.0, "1": 1.0}).collect():
        by_lane[row.sequence_id >> 32].append((row.sequence_id, row.offset, row.doc_id % 3 == 2))
    assert all([last for *_, last in sorted(pieces)] == sorted(last for *_, last in pieces) for pieces in by_lane.values())
    assert pack(docs.limit(0), tokenizer_file(NAME)).collect() == []
