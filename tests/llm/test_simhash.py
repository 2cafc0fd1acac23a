import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from skyfold.operators.components import connected_components
from skyfold.llm.simhash import BYTES, drop_near_copies, fingerprint, linking, near_copy_groups, near_links, posting_positions


def plain_fingerprint(text, n=3):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate({i: " " for i in (9, 10, 11, 12, 13)}).split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "Two WORDS", "É é x y z\x0bw", "a b c a b c a b c", "w " * 70_000 + "end"])
def test_fingerprint(text):
    assert fingerprint(text and text.encode(), 3) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", range(8))
def test_pairs_with_the_guaranteed_bytes_meet(max_bits):
    groups = posting_positions(BYTES - max_bits)
    assert all(any(set(g) <= set(shared) for g in groups) for shared in combinations(range(8), BYTES - max_bits))


def clustered(seed, count):
    """Fingerprints scattered around a few centres."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(6)]
    return sorted({rng.choice(centres) ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}) for _ in range(count)})


def near_pairs(values, max_bits=3):
    return [(i, j) for i, j in combinations(range(len(values)), 2) if (values[i] ^ values[j]).bit_count() <= max_bits]


@pytest.mark.parametrize("seed", range(5))
def test_links_connect_what_all_pairs_connect(seed):
    values = clustered(seed, 400)
    links = linking(np.array(values, np.uint64), 3)
    assert set(map(tuple, map(sorted, links))) <= set(near_pairs(values))
    assert plain_components(range(len(values)), links) == plain_components(range(len(values)), near_pairs(values))


@pytest.mark.parametrize("block", [1000, 20])
def test_index_finds_all_components(spark, block):
    values = clustered(9, 250)
    nodes = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in enumerate(values)], "node long, fingerprint long")
    links = [tuple(r) for r in near_links(nodes, 3, block).collect()]
    assert plain_components(range(len(values)), links) == plain_components(range(len(values)), near_pairs(values))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 100), (5, 5), (300, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 200: 100}


def test_groups_and_what_stays(spark):
    base = " ".join(f"word{i}" for i in range(4000))
    rows = [(7, base), (3, base + " more"), (5, base.upper()), (1, None), (2, "  "), (8, "other words stand here"), (None, base), (9, "x")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    found = {r.doc_id: r for r in near_copy_groups(docs).collect()}
    assert len(found) == len(rows)
    assert {i: r.component_id for i, r in found.items()} == {7: 3, 3: 3, 5: 3, 1: 1, 2: 1, 8: 8, None: 3, 9: 9}
    assert all(r.fingerprint == f"{plain_fingerprint(dict(rows)[i]):016x}" for i, r in found.items())
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 1, 8, 9, None}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copy_groups(docs).collect() == [] and drop_near_copies(docs).collect() == []
