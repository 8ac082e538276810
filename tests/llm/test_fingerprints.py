"""SimHash fingerprints and their groups against brute force."""

import numpy as np
import pytest
import xxhash

from hearth.llm import fingerprints

RANDOM = np.random.default_rng(3)


def plain_fingerprint(text, size=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The least index reachable from each by links of at most four bits."""
    parents = list(range(len(prints)))

    def root(i):
        while parents[i] != i:
            i = parents[i]
        return i

    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4:
                low, high = sorted((root(i), root(j)))
                parents[high] = low
    return [root(i) for i in range(len(prints))]


# Made up for these tests.
WORDS = [f"w{i}" for i in range(300)]
LONG = " ".join(RANDOM.choice(WORDS, 400))
TEXTS = [None, "", " \n\v ", "Word", "word", "two\x1fwords Äb", "a b c", "a  b\tc D", "a b c d e", "日本 \xa0 x y z é",
         LONG, LONG.upper(), LONG + " more", LONG.replace("w7 ", "w8 "), "x" * 5000]


def test_fingerprints_equal_plain_ones(monkeypatch):
    for at_once in (4, 5, 1 << 16):
        monkeypatch.setattr(fingerprints, "WORDS_AT_ONCE", at_once)
        for text in TEXTS:
            assert fingerprints.fingerprint(text, 4) % 2**64 == plain_fingerprint(text), text


@pytest.mark.parametrize("slot_rows", [7, 50_000])
def test_groups_equal_brute_force(spark, slot_rows):
    # Chains around a few centres, a dense ball, repeats, zero and far values.
    prints = [0, 0, 2**64 - 1]
    for center in RANDOM.integers(0, 2**63, 12).tolist():
        for steps in range(25):
            prints.append(center)
            for bit in RANDOM.integers(0, 64, RANDOM.integers(1, 4)).tolist():
                center ^= 1 << bit
    prints += [5 ^ (1 << int(a)) ^ (1 << int(b)) for a, b in RANDOM.integers(0, 64, (60, 2))]
    rows = [(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)]
    marked = spark.createDataFrame(rows, "doc_id long, fingerprint long").repartition(5)
    found = {r.doc_id: r.component_id for r in fingerprints.fingerprint_groups(marked, slot_rows=slot_rows).collect()}
    assert [found[i] for i in range(len(prints))] == plain_groups(prints)


def test_documents_with_odd_rows(spark, tmp_path):
    rows = [(i, t, 0, "x") for i, t in enumerate(TEXTS)] + [(3, "another text of five words", 0, "x"), (None, LONG, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int, fingerprint string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    prints = [plain_fingerprint(t) for t in TEXTS] + [plain_fingerprint(rows[-2][1])]
    found = sorted(map(tuple, fingerprints.document_fingerprints(spark, str(tmp_path)).where("doc_id IS NOT NULL").collect()))
    ids = [*range(len(TEXTS)), 3]
    groups = plain_groups(prints)
    assert found == sorted((ids[i], f"{p:016x}", ids[groups[i]]) for i, p in enumerate(prints))


def test_no_rows(spark):
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], "doc_id long, fingerprint long")).count() == 0
