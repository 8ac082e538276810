"""Near words, forms and roots against brute force."""

import collections
import re

import numpy as np
import pytest

from hearth.llm import spelling

RANDOM = np.random.default_rng(5)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts, ratio=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((w, n, len(near[w]), forms[w], counts.get(forms[w]), root(w)) for w, n in counts.items())


def made_up_words():
    """Random short words over few letters, edited copies, runs and long words."""
    words = {"".join(RANDOM.choice(list("abcé"), RANDOM.integers(1, 9))) for _ in range(150)}
    for word in list(words)[:60]:
        at = int(RANDOM.integers(0, len(word)))
        words |= {word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "ÿ" + word[at + 1:]}
    words |= {"a" * 2500, "a" * 2501, "b" + "a" * 2500, "a" * 1200 + "b" + "a" * 1300, "zz"}
    words.discard("")
    return {word: int(10 ** RANDOM.uniform(0, 5)) for word in sorted(words)}


def test_acceptor_is_minimal_and_finds_all_pairs():
    words = sorted(w for w in made_up_words() if len(w) < 100)
    acceptor = spelling.Acceptor(words)
    found = [tuple(sorted(pair)) for pair in acceptor.near().tolist()]
    assert sorted(found) == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]
    endings = {tuple(sorted(w[len(p):] for w in words if w.startswith(p))) for w in words for p in (w[:i] for i in range(len(w) + 1))}
    assert len(acceptor.arcs) == len(endings)


@pytest.mark.parametrize("slot_words", [5, 20_000])
def test_groups_equal_brute_force(spark, slot_words):
    counts = made_up_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    found = spelling.spelling_groups(words, slot_words=slot_words).select("word", "n", "n_near", "form", "form_n", "root")
    assert sorted(map(tuple, found.collect())) == plain_groups(counts)


def test_word_counts(spark):
    # Made-up texts.
    texts = [None, "", "123", "short words only", "Straße ÀRGERLICH àrgerlich ärgerlich", "Letters9letters letters_LETTERSĀletters",
             "wordswithoutend" * 2000, "wordswithoutend" * 2000, "same same separate separate"]
    found = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    plain = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    assert dict(map(tuple, found.collect())) == {w: n for w, n in plain.items() if len(w) >= 7 and n >= 2}


def test_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "word string, n long")).count() == 0
