"""Every corpus operator on small tables with odd rows, against brute force."""

import collections
import hashlib
import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm import (bpe, class_model, languages, near_copies, neighbours, passages, personal_data, quality,
                        sharding, templates)

# Made up for these tests: prose from a few words, copies, and texts that are
# null, empty, blank, one word, very long or not in any alphabet.
RANDOM = np.random.default_rng(1)
ENGLISH, GERMAN = "the of and to in is that it was for".split(), "der die und das nicht ist ein zu von mit".split()


def prose(words, count):
    return " ".join(RANDOM.choice(words) + "abcdefgh"[RANDOM.integers(8)] * RANDOM.integers(3) for _ in range(count))


BASE = prose(ENGLISH, 120)
TEXTS = [None, "", " \n\t ", "word", "two words", "12345 !!", "日本語 текст é", "a" * 450, prose(ENGLISH, 9000),
         BASE, BASE, BASE + " more", prose(GERMAN, 50) + BASE[50:400], BASE[:260],
         *(prose(ENGLISH, 60) for _ in range(8)), *(prose(GERMAN, 60) for _ in range(8))]
COLUMNS = "doc_id long, text string, lang string, score double, component_id string, shard int, word long"


@pytest.fixture(scope="module")
def documents(spark):
    """The odd texts, with further columns named like some results."""
    rows = [(i, t, "en" if i < 22 else "de", 0.5, "x", None, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_languages(documents, nothing):
    profiles = languages.learn_profiles(documents)
    found = by_id(languages.identify_languages(documents, profiles))
    assert len(found) == len(TEXTS)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (0, 1, 2, 5))
    assert {found[i].lang_pred for i in range(14, 22)} == {"en"} and {found[i].lang_pred for i in range(22, 30)} == {"de"}
    assert set(found[12].languages) == {"de", "en"}
    unlearned = by_id(languages.identify_languages(documents, languages.learn_profiles(nothing)))
    assert {row.lang_pred for row in unlearned.values()} == {"und"}
    assert languages.identify_languages(nothing, profiles).count() == 0


def test_quality_separates_held_out_texts(spark, nothing):
    good = [prose(ENGLISH, 40) for _ in range(60)]
    bad = [re.sub(" ", "!!# ", prose(ENGLISH, 40)).upper() for _ in range(60)]
    rows = spark.createDataFrame([(i, t, int(i < 60)) for i, t in enumerate(good + bad)], "doc_id long, text string, quality int")
    scores = by_id(quality.score_quality(rows, quality.learn_quality(rows.where("doc_id % 3 != 1"))))
    assert all((scores[i].score >= 0.5) == (i < 60) for i in range(1, 120, 3))
    untrained = quality.learn_quality(rows.limit(0))
    assert {row.score for row in quality.score_quality(rows, untrained).collect()} == {0.5}
    assert quality.score_quality(nothing, untrained).count() == 0


def test_quality_scores_odd_texts(documents):
    classifier = quality.learn_quality(documents.withColumn("quality", F.lit(1)))
    assert all(0 <= row.score <= 1 for row in quality.score_quality(documents, classifier).collect())


def test_personal_data_patterns_and_model():
    # Made-up addresses and numbers.
    text = "é mail a.b@x.example.org, ip 10.0.0.1 not 300.1.1.1, card 4111 1111 1111 1111, +44 (20) 7946 0018; call 555-0187"
    base, spans = personal_data.find_spans([text])[0]
    assert [(k, text[a:b]) for k, a, b in base] == [
        ("email", "a.b@x.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946 0018")]
    assert ("phone", text.index("555"), len(text)) in spans and set(base) <= set(spans)


def test_personal_data_report(spark, tmp_path):
    # Made-up addresses and numbers.
    rows = [(1, "é a@b.org 10.0.0.1, c@d.org"), (2, None), (3, ""), (4, "nothing here")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(personal_data.document_personal_data(spark, str(tmp_path)))
    spans = "email:2:9,email:20:27,ip:10:18"
    assert found[1][1:] == (2, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert all(found[i][1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "") for i in (2, 3, 4))


def test_personal_data_in_long_lists():
    # Made-up names and numbers.
    text = " ; ".join(f"call me on 555-{i:04} today" for i in range(300))
    found = [text[start:end] for _, start, end in personal_data.find_spans([text])[0][1]]
    assert found == [f"555-{i:04}" for i in range(300)]


def test_email_search_equals_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(500):
        text = "".join(RANDOM.choice(list("ab.@- @.é"), 30))
        assert [s[1:] for s in personal_data.emails(text)] == [m.span() for m in plain.finditer(text)]


def test_redaction_keeps_columns_and_nulls(documents):
    redacted = personal_data.redact(documents)
    assert redacted.columns == documents.columns
    assert {i: row.text for i, row in by_id(redacted).items()} == dict(enumerate(TEXTS))


def test_redaction_of_overlapping_spans_keeps_the_text_around(spark):
    # Made-up addresses.
    texts = {1: "root@10.0.0.1 is up", 2: "at +192.168.1.100, they say", 3: "a@b.org,10.0.0.1 stay two"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {i: row.text for i, row in by_id(personal_data.redact(rows)).items()} == {
        1: "<email> is up", 2: "at <phone>, they say", 3: "<email>,<ip> stay two"}


def test_neighbours_against_brute_force(spark):
    vectors = RANDOM.normal(size=(900, 8)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = collections.defaultdict(dict)
    for row in neighbours.nearest(table.where("vec_id % 50 = 0"), table).collect():
        found[row.query_id][row.rank] = row.vec_id
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 900, 50):
        near = np.round(exact @ exact[query], 9)
        near[query] = -9
        best = np.lexsort((np.arange(900), -near))[:5]
        hits += len(set(best.tolist()) & set(found[query].values()))
        assert sorted(found[query]) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * 18 and set(found) == set(range(0, 900, 50))
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_bpe_round_trip_and_reference_ids(documents, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    found = by_id(bpe.encode_documents(documents, path))
    for i, text in enumerate(TEXTS):
        assert found[i].token_ids == plain.encode(text or "", add_special_tokens=False).ids
        assert found[i].decoded == (text or "")
    special = "a <|endoftext|>b  \n c   don't"
    with open(path, encoding="utf-8") as file:
        encoder = bpe.TrieEncoder(file.read())
    assert encoder.encode([special])[0].tolist() == plain.encode(special).ids
    assert json.dumps(encoder.decode(encoder.encode([special])[0])) == json.dumps(special)
    assert bpe.encode_documents(nothing, path).count() == 0


def shingle_set(text, size):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_copies_against_all_pairs(spark, documents, nothing):
    edited = [re.sub(r"^\S+", f"new{i}", BASE) for i in range(12)]
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(
        list(enumerate(edited, 100)), "doc_id long, text string"))
    texts = dict(enumerate(TEXTS)) | dict(enumerate(edited, 100))
    sets = {i: shingle_set(t, 3) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_copies.near_copy_groups(rows, 3, 85))
    assert {i: (r.component_id, r.n_shingles) for i, r in found.items()} == {i: (group[i], len(sets[i])) for i in texts}
    assert near_copies.near_copy_groups(nothing).count() == 0


def test_class_model(documents, nothing):
    found = by_id(class_model.score_texts(documents, F.col("doc_id") % 5 != 1))
    tokens = {i: re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
              for i, t in enumerate(TEXTS)}
    counts = collections.Counter(w for i, own in tokens.items() if i % 5 != 1 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(w in counts for w in own))
        assert found[i].train_tokens == total and found[i].score < 0
    assert class_model.score_texts(documents, F.lit(False)).count() == len(TEXTS)
    assert class_model.score_texts(nothing, F.lit(True)).count() == 0


def test_rare_words_have_classes(spark, monkeypatch):
    # Made-up words: those with n and with v take turns, and the last 30 of each are rare.
    monkeypatch.setattr(class_model, "CLUSTERED_WORDS", 40)
    words = [*range(20)] * 50 + [*range(20, 50)] * 3
    turns = [f"{kind}{i}" for pair in zip(RANDOM.permutation(words), RANDOM.permutation(words)) for kind, i in zip("nv", pair)]
    rare = range(20, 50)
    texts = [" ".join(turns[i:i + 20]) for i in range(0, len(turns), 20)]
    texts += [" ".join(f"n{i} v{i}" for i in rare), " ".join([f"n{i}" for i in rare] + [f"v{i}" for i in rare])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(class_model.score_texts(rows, F.col("doc_id") < len(texts) - 2))
    usual, odd = found[len(texts) - 2], found[len(texts) - 1]
    assert usual.base_score == pytest.approx(odd.base_score) and usual.score > odd.score + 5


def test_leaks_with_new_parameters(spark, documents, nothing):
    question = "If a train with {} cars leaves the old station at noon and each car of the {} holds exactly {} people, how many ride?"
    items = spark.createDataFrame([(7, question.format(12, 12, 80)), (8, None), (9, ""), (9, "short one")], "item_id int, text string")
    texts = spark.createDataFrame([
        (1, "Before. " + question.format(12, 12, 80) + " After."), (2, question.format("1,500", "1,500", 31)),
        (3, question.format(5, 6, 80)), (4, "nothing of the kind")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.reworded for r in templates.find_leaks(texts, items).collect()}
    assert found[1, 7] is False and found[2, 7] is True and set(found) == {(1, 7), (2, 7)}
    assert templates.find_leaks(documents, items).count() == 0
    assert templates.find_leaks(nothing, items.limit(0)).count() == 0


def test_leaks_with_one_edited_mention(spark):
    # Made-up question: one of two mentions of a number or a name is edited.
    question = ("a farmer called {} sells 12 baskets of ripe apples at the market in the old town and then walks home "
                "along the river where {} meets a friend who buys {} more baskets for the school")
    items = spark.createDataFrame([(1, question.format("Ann", "Ann", 12))], "item_id int, text string")
    texts = spark.createDataFrame([(1, question.format("Ann", "Ann", 15)), (2, question.format("Ann", "Eve", 12))],
                                  "doc_id long, text string")
    found = {r.doc_id: (r.n_windows, r.reworded) for r in templates.find_leaks(texts, items).collect()}
    words = len(question.split())
    # The name stands in eight windows, the number, five words before the end, in six.
    assert found == {1: (words - 7 - 6, False), 2: (words - 7 - 8, False)}


def test_leaks_of_short_and_lower_cased_items(spark):
    # Made-up questions.
    long = "Did Anna Berg meet Carl Dahl in Oslo or did Eva Falk meet Georg Holm in Bergen"
    items = spark.createDataFrame([(1, "What is 48 * 17?"), (2, "What is the capital of France?"), (3, long)],
                                  "item_id int, text string")
    texts = spark.createDataFrame([
        (1, "Quick, what is 48 * 17? Say it."), (2, "Then he asked, What is the capital of France?"), (3, "so: " + long.lower()),
        (4, "What is 48 + 17?"), (5, "What is 48?")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.coverage, r.reworded) for r in templates.find_leaks(texts, items).collect()}
    assert found == {(i, i, 1.0, False) for i in (1, 2, 3)}


def test_shards_are_full_and_gapless(documents, nothing):
    rows = sharding.shard_documents(documents, 4).collect()
    slots = collections.defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert row["size"] == len((TEXTS[row.doc_id] or "").encode()) + 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == len(TEXTS)
    assert sharding.shard_documents(nothing, 4).count() == 0


def test_repeated_passages_against_brute_force(documents, nothing):
    data = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    counts = collections.Counter(b[i:i + 200] for b in data.values() for i in range(len(b) - 199))
    found = by_id(passages.remove_repeats(documents))
    for i, own in data.items():
        gone = np.zeros(len(own), bool)
        for start in range(len(own) - 199):
            if counts[own[start:start + 200]] > 1:
                gone[start:start + 200] = True
        assert bytes(found[i].kept) == np.frombuffer(own, np.uint8)[~gone].tobytes()
        assert sum(s.end - s.start for s in found[i].spans) == gone.sum() and found[i].n_bytes == len(own)
    assert passages.remove_repeats(nothing).count() == 0


def test_passage_keys_spread_over_their_ranges():
    data = np.random.default_rng(5).integers(97, 123, 200_000).astype(np.uint8)
    keys = passages.string_runs(data, np.array([0, len(data)]), 200)[3]
    shares = np.histogram((keys >> np.uint64(60)).astype(int), bins=range(17))[0] / len(keys)
    assert len(keys) > 1000 and shares.max() < 0.1
