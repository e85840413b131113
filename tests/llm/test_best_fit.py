"""Plans against the best of all packings, and pieces against the tokens of their documents."""

import os
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from cairn.llm.best_fit import pack_whole, plan, reduce


def fewest(lengths, width):
    """The least number of sequences, over all ways to deal out ``lengths``."""

    @lru_cache(None)
    def search(left, rooms):
        if not left:
            return len(rooms)
        first, rest = left[0], left[1:]
        options = [tuple(sorted([*rooms[:i], r - first, *rooms[i + 1 :]])) for i, r in enumerate(rooms) if r >= first]
        return min(search(rest, o) for o in {*options, tuple(sorted([*rooms, width - first]))})

    return search(tuple(sorted(lengths, reverse=True)), ())


def test_fixed_sequences_never_cost_another_one():
    rng = np.random.default_rng(2)
    reduced = 0
    for _ in range(300):
        lengths = rng.integers(1, 21, rng.integers(1, 9)).tolist()
        left = Counter(lengths)
        fixed = reduce(left, 20)
        reduced += bool(fixed)
        assert all(sum(held) <= 20 for _, held in fixed)
        used = Counter(size for times, held in fixed for size in held * times)
        assert used + left == Counter(lengths)
        assert sum(times for times, _ in fixed) + fewest(left.elements(), 20) == fewest(lengths, 20)
    assert reduced > 200


def test_plans_hold_every_document_and_waste_little():
    rng = np.random.default_rng(3)
    counts = Counter(np.minimum(rng.lognormal(5, 1.2, 50_000).astype(int) + 1, 2048).tolist())
    sequences = plan(counts, 2048)
    assert Counter({s: 0 for s in counts}) + sum(
        (Counter({s: n * times for s, n in Counter(held).items()}) for times, held in sequences), Counter()
    ) == counts
    assert all(sum(held) <= 2048 for _, held in sequences)
    total = sum(size * n for size, n in counts.items())
    assert sum(times for times, _ in sequences) <= total / 2048 * 1.001 + 1


def test_pieces_are_the_documents_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["", None, "one two", "a b " * 3000, "é\n" * 900, "x" * 5000, "<|endoftext|> y", *["same"] * 40, *[f"w{i} " * i for i in range(300)]]
    rows = [(i if i % 50 else None, t, "x", 1) for i, t in enumerate(texts)] + [(7, texts[7], "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, piece int").repartition(5)
    pieces = pack_whole(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (0,)) for i, t, *_ in rows)
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length <= 4 * 2048
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.piece, p.start, tuple(np.frombuffer(p.ids, "<u4").tolist())))
    for held in sequences.values():
        held.sort()
        assert held[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and sum(held[-1]) <= 2048
    for (doc, ids), times in want.items():
        if doc is not None and times == 1 and doc != 7:
            parts = sorted(documents[doc])
            assert [n for n, *_ in parts] == list(range(len(parts))) and sum((p for *_, p in parts), ()) == ids
            assert len(parts) == -(-len(ids) // 2048) and all(len(p) == 2048 for *_, p in parts[1:])
    assert len(documents[7]) == 3
    total = sum(p.length for p in pieces)
    assert len(sequences) <= total // 2048 + 2


def test_no_documents_give_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_whole(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0
