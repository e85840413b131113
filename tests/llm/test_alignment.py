"""Alignments against a comparison of every token of one tokenizer with every token of the other."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cairn.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "", None, "naïve café déjà vu", "x", "  two  spaces ", "line\nbreak\ttab",
    "<|endoftext|> and </s> are plain", "日本語のテキスト 🎉", "a ▁ b", "the the the the " * 300, "The quick brown fox", "ﬁne ½", " lead",
]


def spans(tokens):
    at, out = 0, []
    for i, name in tokens:
        out.append((i, at, at + len(name)))
        at += len(name)
    return out


def brute(texts):
    """Each text's row, by definition."""
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    # The byte-level alphabet: printable bytes stand for themselves, others for code points from 256.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [x for x in range(256) if x not in plain]
    letters = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(other)}
    found = []
    for text in texts:
        whole = b" " + (text or "").encode()
        first = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
        second = [
            (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in (b.encode(text) if text else [])
        ]
        if any(b"".join(n for _, n in side) != whole for side in (first, second)):
            first = second = []
        found.append((spans(first), spans(second)))
    links = [[(i, j) for i, s, e in x for j, t, f in y if s < f and t < e] for x, y in found]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(most.get(i, 0), n)
    rows = []
    for (x, y), pairs in zip(found, links):
        cuts = sorted({e for *_, e in x} & {e for *_, e in y})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (x, y))
            for low, high in zip([0, *cuts], cuts)
        ]
        rows.append((
            len(x), len(y), len(cuts), len(pairs), sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        ))
    return rows, counts


@pytest.mark.parametrize("docs_of_chunk", [1, 3, 1 << 16])
def test_equals_comparing_all_tokens(spark, monkeypatch, docs_of_chunk):
    texts = [*TEXTS, *TEXTS[:3]]
    want, counts = brute(texts)
    rows = [(None if i == 3 else i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk string, n_a int").coalesce(2)
    if docs_of_chunk < 1 << 16:
        docs = docs.repartition(len(texts) // docs_of_chunk)
    found, pairs = alignment.align(docs, *PATHS)
    got = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert got == {r[0]: w for r, w in zip(rows, want)}
    assert {(r.a, r.b): r["count"] for r in pairs.collect()} == counts


def test_no_documents_have_no_pairs(spark):
    rows, pairs = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *PATHS)
    assert rows.count() == pairs.count() == 0
