"""Repeated rows and crowds of texts from one template, against exact results."""

import numpy as np
import pytest

from hearth.llm import near_copies, passages

RANDOM = np.random.default_rng(9)


def plain_groups(sets, percent):
    """The least index reachable from each by links between all pairs."""
    parents = list(range(len(sets)))

    def root(i):
        while parents[i] != i:
            i = parents[i]
        return i

    columns = sorted(set().union(*sets))
    table = np.zeros((len(sets), len(columns)), np.float32)
    places = {shingle: i for i, shingle in enumerate(columns)}
    for row, own in zip(table, sets):
        row[[places[s] for s in own]] = 1
    common = table @ table.T
    sizes = table.sum(axis=1)
    for i, j in np.argwhere(np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1)).tolist():
        low, high = sorted((root(i), root(j)))
        parents[high] = low
    return [root(i) for i in range(len(sets))]


def shingles(text, size=3):
    words = text.split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


@pytest.mark.parametrize("slot_sets", [300])
def test_links_within_one_template(spark, slot_sets):
    # Made-up texts of one template: most lie just below the threshold to each
    # other, and every fourth has a partner just above it.
    template = [f"t{i}" for i in range(300)]
    texts = []
    for i in range(1600):
        words = list(template)
        for place in RANDOM.choice(300, 9, replace=False):
            words[place] = f"own{i}x{place}"
        texts.append(" ".join(words))
        if i % 4 == 0:
            for place in RANDOM.choice(300, 6, replace=False):
                words[place] = f"other{i}x{place}"
            texts.append(" ".join(words))
    order = RANDOM.permutation(len(texts))
    docs = spark.createDataFrame([(i, texts[at]) for i, at in enumerate(order.tolist())], "doc_id long, text string").repartition(6)
    found = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs, 3, 85, slot_sets).collect()}
    want = plain_groups([shingles(texts[at]) for at in order], 85)
    assert len(set(want)) > 1000
    assert [found[i] for i in range(len(texts))] == want


def test_repeated_ids(spark):
    # Made-up texts; two rows are equal and one id has two texts.
    text, other = (" ".join(RANDOM.choice([f"{c}{i}" for i in range(500)], 90)) for c in "ab")
    rows = [(5, text), (5, text), (3, text + " more"), (7, other), (7, "some words of its own"), (None, other), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    groups = near_copies.near_copy_groups(docs, 3, 85).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in groups) == [(0, 7), (2, 2), (3, 3), (5, 3), (5, 3), (7, 7), (7, 7)]
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in passages.remove_repeats(docs, 200).collect())
    assert kept == [(0, ""), (2, ""), (3, " more"), (5, ""), (5, ""), (7, ""), (7, "some words of its own")]
