"""Classes of similar documents against brute force. All texts are made up for the test."""

import numpy as np
import pytest

from skewer.llm import jaccard_join
from skewer.llm.ship import ship_package
from tests.llm.test_text_operators import documents, odd_texts, sets_of


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def classes_of(texts, percent):
    sets, label = sets_of(texts), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(sets[i]), label[i]) for i in range(len(texts))]


@pytest.mark.parametrize("few,block,percent", [(40, 1 << 19, 80), (2, 1 << 12, 80), (5, 1 << 19, 60)])
def test_classes_equal_brute_force(spark, monkeypatch, few, block, percent):
    monkeypatch.setattr(jaccard_join, "FEW", few)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    texts = odd_texts(n=40)
    base = [f"x{i}" for i in range(200)]
    for i in range(40):  # many texts around one, some of them close enough to each other
        texts.append(" ".join([*base[:i * 4], f"new{i}", *base[i * 4 + 1:]]))
        texts.append(" ".join([*base[:i * 3], *(f"y{i // 2}-{k}" for k in range(12)), *base[i * 3 + 12:]]))
    rows = jaccard_join.group_similar(documents(spark, texts).repartition(7), percent).collect()
    assert sorted(map(tuple, rows)) == classes_of(texts, percent)


def test_similar_sets_share_enough_of_their_prefixes():
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[a:a + n]).encode() for a, n in zip(rng.integers(0, 8, 80), rng.integers(30, 53, 80))]
    loads = rng.integers(0, 50, jaccard_join.COUNTERS).astype(float)
    sets = jaccard_join.OrderedSets(texts, loads, 80)
    own = [sets.hashes[a:b] for a, b in zip(sets.starts, sets.starts[1:])]
    assert set(sets.matches) > {1}
    for i, one in enumerate(own):
        for j, other in enumerate(own[:i]):
            both = len(np.intersect1d(one, other))
            if 100 * both >= 80 * (len(one) + len(other) - both):
                met = np.intersect1d(one[:sets.prefix[i]], other[:sets.prefix[j]])
                assert len(met) >= min(sets.matches[i], sets.matches[j])


def test_bits_differ_in_no_more_places_than_sets():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    sets = [rng.permutation(pool)[:n] for n in (0, 1, 63, 64, 65, 100, 128, 129, 300)]
    bits, begin = jaccard_join.parity_bits(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets):
            a, b = sorted((bits[begin[k]:begin[k + 1]] for k in (i, j)), key=len)
            while len(b) > len(a):
                b = b[:len(b) // 2] ^ b[len(b) // 2:]
            assert np.bitwise_count((a ^ b).view(np.uint64)).sum() <= len(np.setxor1d(one, other))


def test_chance_shingles_do_not_bring_all_documents_together(spark, monkeypatch):
    """Texts in a chain, each sharing a common shingle with the next group, are compared only around a lead."""
    monkeypatch.setattr(jaccard_join, "FEW", 2)
    compared, with_partner = [], jaccard_join._with_partner

    def counted(groups, traits, percent):
        compared.extend(row["count"] for row in groups.groupBy("group").count().collect())
        return with_partner(groups, traits, percent)

    monkeypatch.setattr(jaccard_join, "_with_partner", counted)
    common = [" ".join(f"c{k}-{i}" for i in range(5)) for k in range(31)]
    texts = [f"{common[k]} {common[k + 1]} own{k}-{i}" for k in range(30) for i in range(4)]
    rows = jaccard_join.group_similar(documents(spark, texts)).collect()
    assert sorted(map(tuple, rows)) == classes_of(texts, 80)
    assert 0 < max(compared) < len(texts) / 4


def test_no_documents(spark):
    assert jaccard_join.group_similar(documents(spark, ["a"]).limit(0)).collect() == []
