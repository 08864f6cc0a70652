"""Groups equal those of a comparison of all pairs."""

import random
from itertools import combinations

import pytest
import xxhash

from reachlens.llm import groups, simhash
from reachlens.session import materialize


def bits_set(text, words=3):
    parts = text.translate({c: c + 32 for c in range(65, 91)}).split(" ")
    shingles = [" ".join(parts[i: i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_the_hashes():
    for text in ("The quick brown Fox jumps", "one", "one two", "É x y z É x y"):
        assert simhash.fingerprint(text.encode()) & (1 << 64) - 1 == bits_set(text)


@pytest.mark.parametrize("radius", [0, 1, 2])
def test_masks_cover_every_choice_of_bits(radius):
    masks = [m & (1 << 64) - 1 for m in simhash.covering_masks(radius)]
    for bits in combinations(range(64), radius):
        assert any(all(not m >> b & 1 for b in bits) for m in masks)


@pytest.mark.parametrize("radius, bucket_limit", [(0, 9), (1, 1), (1, 64), (2, 1), (2, 3), (2, 64)])
def test_links_connect_what_all_pairs_connect(spark, radius, bucket_limit):
    pick = random.Random(radius)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = pick.getrandbits(64)
        for _ in range(6):  # chains of close values
            values.add(value)
            for _ in range(pick.randint(1, 3)):
                value ^= 1 << pick.randrange(64)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), radius, bucket_limit)
    found = {frozenset((r.node, r.root)) for r in simhash.connected_groups(links).collect()}
    roots = {v: v for v in signed}

    def root(v):
        while roots[v] != v:
            v = roots[v]
        return v

    for a, b in combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius and root(a) != root(b):
            roots[max(root(a), root(b))] = min(root(a), root(b))
    assert {f for f in found if len(f) > 1} == {frozenset((v, root(v))) for v in signed if root(v) != v}


def test_long_paths_take_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(groups, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    for shuffled in (False, True):
        nodes = list(range(3_000))
        if shuffled:
            random.Random(4).shuffle(nodes)
        written.clear()
        found = groups.connected_groups(spark.createDataFrame([*zip(nodes, nodes[1:]), (9_001, 9_000)], "a long, b long")).collect()
        assert {(r.node, r.root) for r in found} == {*((n, 0) for n in nodes), (9_000, 9_000), (9_001, 9_000)}
        assert written.count("roots") <= 16


def test_copies_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (3, "A B C D"), (None, "a b c d"), (7, None), (8, "")], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {5: 3, 3: 3, None: 3, 7: 7, 8: 7}
