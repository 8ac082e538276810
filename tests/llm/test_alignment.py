"""Tokens of two tokenizers aligned over small texts, against brute force."""

import collections
import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearth.llm import alignment
from hearth.llm.bpe import byte_alphabet

FOLDER = os.environ["TOKENIZER_DIR"]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

# Made up for these tests.
TEXTS = [None, "", " ", "a", "Tokenization of unbelievable words", "  two  spaces\n\n\tand\r\nlines ", "<|endoftext|> and <s></s><unk>",
         "Grüße aus Köln, ¿qué tal? 日本語 текст 🙂🙃", "a ▁ sign that stands for a space", "x" * 3000, "1234567890 3.14159",
         "the same words again and again " * 40, "the same words again", "the same words again", "\x00\x01 zero \xa0 hard space"]


def plain_alignment(texts):
    """Every document's links found by comparing all byte ranges."""
    a_tokens = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_tokens.encode_special_tokens = True
    b_tokens = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    alphabet = byte_alphabet()

    def ranges(ids, spell):
        spans, end = [], 0
        for i in ids:
            spans.append((end, end := end + len(spell(i)), i))
        return spans, b"".join(map(spell, ids))

    def spell_a(i):
        return bytes(alphabet[c] for c in a_tokens.id_to_token(i))

    def spell_b(i):
        piece = b_tokens.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_tokens.is_byte(i) else piece.replace("▁", " ").encode()

    rows, links = [], []
    for text in texts:
        a, joined_a = ranges(a_tokens.encode(" " + (text or "")).ids, spell_a)
        b, joined_b = ranges(b_tokens.encode(text or ""), spell_b)
        if not text or not joined_a == joined_b == f" {text}".encode():
            a = b = []
        ends = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        groups = ["|".join(",".join(str(i) for _, end, i in side if low < end <= high) for side in (a, b))
                  for low, high in zip([0, *ends], ends)]
        links.append([(i, j) for s, e, i in a for t, f, j in b if s < f and t < e])
        rows.append([len(a), len(b), len(ends), len(links[-1]), ";".join(groups)])
    counts = collections.Counter(pair for own in links for pair in set(own))
    most = collections.Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [(*row[:4], sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own),
             hashlib.sha256(row[4].encode()).hexdigest() if row[4] else "") for row, own in zip(rows, links)]


@pytest.mark.parametrize("chunk_bytes", [40, 1 << 22])
def test_alignment_equals_brute_force(spark, tmp_path, monkeypatch, chunk_bytes):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
    # Extra columns named like results, and a doc_id that repeats.
    rows = [(min(i, 12), t, 1, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int, chunk string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = alignment.document_alignment(spark, str(tmp_path)).select(*COLUMNS).collect()
    assert sorted(map(tuple, found)) == sorted((min(i, 12), *row) for i, row in enumerate(plain_alignment(TEXTS)))


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_alignment(spark, str(tmp_path)).count() == 0
