"""The corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cairn.llm import exact_dedup, main_text, mixing, near_dedup, packing, pseudonyms, toxicity, transcripts, vector_search, warc
from cairn.llm.tables import bounded_sample

DOCS = "doc_id long, text string, source string, head string, part int"


def docs(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    a, b = words(1, 300), words(2, 40)
    near = [*a[:150], "changed", *a[151:]]
    rows = [
        (5, " ".join(a), "s1"), (2, " ".join(a), "s2"), (9, " ".join(near), "s1"), (3, " ".join(b), None),
        (4, "", "s1"), (6, None, "s2"), (7, "One\ttwo", "s1"), (8, "one two", ""), (7, "One\ttwo", "s1"),
        (None, " ".join(b), "s1"), (10, "é " * 5000, "s3"), (11, "  \n ", "s1"),
    ]
    return docs(spark, rows)


@pytest.fixture(scope="module")
def empty_docs(spark):
    return docs(spark, [])


def test_exact_groups_match_brute_force(odd_docs):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    for keep, best in (("smallest", min), ("largest", max)):
        got = exact_dedup.content_groups(odd_docs, keep=keep).collect()
        assert len(got) == len(rows)
        for r in got:
            same = [i for i, t in rows if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256]
            assert r.group_size == len(same)
            assert r.keep_id == best([i for i in same if i is not None], default=None)
        assert sum(r.kept for r in got) == len({t for _, t in rows})
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_copies_of_a_common_text_form_one_group(spark):
    # One text fills a third of the rows, and only it is sorted in several runs.
    rows = [(i, "common " * 50 if i % 3 == 0 else f"common {i // 6}") for i in range(3000)] + [(None, "common 0"), (7, None), (7, "")]
    got = exact_dedup.content_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault(hashlib.sha256((text or "").encode()).hexdigest(), []).append(i)
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    for r in got:
        same = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(i for i in same if i is not None), len(same))


def test_dropping_copies_keeps_one_row_per_text_with_its_columns(odd_docs, empty_docs):
    left = exact_dedup.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in odd_docs.collect()})
    assert exact_dedup.drop_copies(empty_docs).count() == 0


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(width, len(found))
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set()


def brute_components(rows, width, percent):
    ids = sorted(i for i, _ in rows if i is not None)
    component = {i: i for i in ids}
    sets = {i: shingles(t, width) for i, t in rows if i is not None}
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]
    ]
    for _ in ids:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return component


def test_near_duplicates_match_all_pairs(spark, odd_docs, empty_docs):
    base = words(3, 200)
    # A hub whose variants are similar to it, but not to each other, and a chain.
    spokes = [(100 + i, " ".join([*base[: 20 * i], *words(50 + i, 8), *base[20 * i + 8 :]])) for i in range(9)]
    chain = [(200 + i, " ".join([*words(70, 400)[12 * i :], *words(71, 400)[: 12 * i]])) for i in range(6)]
    made = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(99, " ".join(base)), *spokes, *chain], "doc_id long, text string")
    )
    rows = [(r.doc_id, r.text) for r in made.collect()]
    for width, percent in ((3, 85), (5, 80)):
        want = brute_components(rows, width, percent)
        got = near_dedup.near_duplicates(made, width=width, percent=percent).collect()
        assert len(got) == len(rows)
        for r in got:
            assert r.component_id == want.get(r.doc_id)
            assert r.kept == (r.doc_id is None or r.doc_id == r.component_id)
        assert {(r.doc_id, r.n_shingles) for r in got} == {(i, len(shingles(t, width))) for i, t in rows}
    assert near_dedup.near_duplicates(empty_docs).count() == 0


def test_short_texts_at_the_limit_are_all_linked(spark):
    # Windows that move over a text by one word. Neighbours are just similar enough, and those at the ends have no common hub.
    for width, percent, n in ((3, 85, 13), (5, 80, 9)):
        rows = []
        for chain in range(300):
            text = [f"c{chain}w{i}" for i in range(n + width + 5)]
            rows += [(10 * chain + i, " ".join(text[i : i + n + width - 1])) for i in range(6)]
        made = spark.createDataFrame(rows, "doc_id long, text string")
        got = near_dedup.near_duplicates(made, width=width, percent=percent).collect()
        assert [r for r in got if r.component_id != r.doc_id // 10 * 10] == []


def test_low_bits_estimate_the_similarity(spark):
    rng = np.random.default_rng(8)
    pairs, true = [], []
    for shared in np.linspace(0, 400, 60).astype(int):
        values = rng.integers(0, 1 << 63, 800 - shared, dtype=np.uint64)
        least = np.stack([near_dedup.minima(values[:400]), near_dedup.minima(values[-400:])])
        pairs.append(near_dedup.low_bits(least).tolist())
        true.append(shared / (800 - shared))
    made = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a array<long>, b array<long>")
    got = [r[0] for r in made.orderBy("i").select(near_dedup.estimated_similarity(F.col("a"), F.col("b"))).collect()]
    errors = np.array(got) - true
    assert np.abs(errors).max() < 0.2 and abs(errors.mean()) < 0.02


def test_texts_of_a_repeated_identifier_are_all_compared(spark):
    copied, other = words(80, 60), words(81, 60)
    rows = [(1, copied), (5, copied), (5, other), (8, [*other, "more"])]
    made = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(made).collect()} == {1}


def test_mix_meets_targets_and_repeats(spark, odd_docs, empty_docs):
    rows = [(i, "w " * (1 + i % 17), f"s{i % 5}" if i % 7 else "big") for i in range(4000)]
    made = docs(spark, rows)
    quality = spark.createDataFrame([(i, 4.0) for i in range(0, 4000, 2)], "doc_id long, quality double")
    got = mixing.mix(made, quality=quality)
    by_source = got.join(made.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"),
        F.sum("size").alias("check"), F.max("repeats").alias("most"),
    )
    sizes = {r.source: r for r in by_source.collect()}
    total = sum(r["size"] for r in sizes.values())
    assert abs(sum(r.target for r in sizes.values()) - total) < 1e-6 * total
    for place, name in enumerate(sorted(sizes)):
        r = sizes[name]
        assert r["size"] == r.check and r.most <= 3 and abs(r.taken - r.target) <= 10
        assert r.target <= 3 * r["size"]
    assert sorted(got.collect()) == sorted(mixing.mix(made, quality=quality).collect())
    assert mixing.mix(odd_docs).count() == odd_docs.count()
    assert mixing.mix(empty_docs).count() == 0


def test_mix_does_not_depend_on_partitions(spark):
    rows = [(None if i % 2 else 7, "w " * (1 + i % 40) + str(i), f"s{i % 3}") for i in range(300)]
    results = [sorted(mixing.mix(docs(spark, rows[::step]).repartition(n)).drop("doc_id").collect()) for step, n in ((1, 1), (-1, 7))]
    assert results[0] == results[1]


def test_mixing_keeps_documents_without_identifier(spark, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    made = docs(spark, [(1, "one two", "s"), (None, "three four", "s"), (None, "five", "s"), (2, "six", "s")])
    mixed = corpus_pipeline.mix_sources(spark, made, str(tmp_path))
    assert mixed.columns == made.columns
    assert sorted(r.text for r in mixed.collect()) == ["five", "one two", "six", "three four"]


def test_packed_tokens_are_those_of_the_tokenizer(odd_docs, empty_docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    unique = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(unique, ranks, width=64, batch=4).toPandas()
    texts = {r.doc_id: r.text or "" for r in unique.collect()}
    assert set(pieces.doc_id) == set(texts)
    for doc, own in pieces.groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.sort_values("start").ids])
        assert ids.tolist() == [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 1]
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum().bit_count() == 1 and own.length.sum() <= 64
    assert packing.pack_documents(empty_docs, ranks).count() == 0


def test_highest_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=12).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [float("nan")] * 12), (303, [None] * 12), (304, []), (305, [1.0])]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.highest_products(made, F.col("vec_id") % 20 == 0, k=7, block=64).toPandas()
    whole = np.floor(np.array([r[1] for r in rows[:301]], np.float64) * 64).astype(int)
    assert set(got.query_id) == set(range(0, 301, 20))
    for query, own in got.groupby("query_id"):
        scores = whole @ whole[query]
        want = sorted((i for i in range(301) if i != query), key=lambda i: (-scores[i], i))[:7]
        assert own.sort_values("rank").vec_id.tolist() == want
        assert own.sort_values("rank").score.tolist() == scores[want].tolist()


def test_bounds_rule_out_most_rows():
    """Made-up vectors in groups, as those of related texts are."""
    rng = np.random.default_rng(5)
    rows = np.floor(64 * (rng.normal(size=(40, 64))[np.arange(4000) % 40] + rng.normal(0, 0.5, (4000, 64)))).astype(int)
    ids = np.arange(4000)
    found = list(vector_search.top_products(rows[::50], ids[::50], rows, ids, 20))
    for query, (places, scores, _) in zip(ids[::50], found, strict=True):
        whole = np.where(ids == query, -(2**60), rows @ rows[query])
        want = np.lexsort((ids, -whole))[:20]
        assert places.tolist() == want.tolist() and scores.tolist() == whole[want].tolist()
    assert np.mean([left for *_, left in found]) < 400


def test_block_maxima_find_the_exact_neighbours():
    rng = np.random.default_rng(7)
    vectors = []
    for _ in range(500):
        places = np.unique(rng.integers(0, 60, 6))
        weights = rng.random(len(places))
        vectors.append((places, weights / np.linalg.norm(weights)))
    dense = np.zeros((500, 60))
    for i, (places, weights) in enumerate(vectors):
        dense[i, places] = weights
    index = toxicity.BlockMaxIndex(vectors, 60)
    for q in range(0, 500, 25):
        near = index.nearest(*vectors[q], 10, without=q)
        cosines = np.delete(dense @ dense[q], q)
        assert np.allclose(near.similarity, np.sort(cosines)[::-1][:10])


def test_toxicity_is_told_from_labels(spark, empty_docs):
    # The insults are made up.
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(600):
        text = words(i, 80)
        if i % 5 == 0:
            text[10:13] = rng.choice(["grobnik", "vorbled", "snarkwit"], 3)
        rows.append((i, " ".join(text), "s"))
        labels.append((i, int(i % 5 == 0)))
    made = docs(spark, [*rows, (600, None, "s"), (601, "", "s")])
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    judge = toxicity.scorer(made, toxicity.fit(made, marks.where("doc_id < 400")))
    got = {r.doc_id: r.judged for r in made.select("doc_id", judge("text").alias("judged")).collect()}
    assert all((got[i].score >= 0.5) == bool(toxic) for i, toxic in labels[400:])
    assert got[600].score < 0.5 and got[601].score == got[600].score
    assert all(e.toxic == 1 and e.doc_id < 400 for e in got[405].evidence)
    nothing = toxicity.scorer(made, toxicity.fit(empty_docs, marks))
    assert made.where(nothing("text")["score"] >= 0.5).count() == 0


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal values; the last card number and the last date are invalid.
    text = "4111 1111-1111 1111, 10.0.0.255. 2024-02-29 +1 (017) 555-7713 a.b@c.example 4111111111111112 2023-02-30"
    made = docs(spark, [(1, text, "s"), (2, "pay 4111111111111111", "s"), (3, None, "s"), (4, "Version 2.0", "s")])
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(made, "key").collect()}
    card, ip, date, phone, mail = re.fullmatch(
        r"(\d{4} \d{4}-\d{4} \d{4}), ([\d.]+)\. (\d{4}-\d\d-\d\d) (\+1 \(\d{3}\) \d{3}-\d{4}) (\S+@\S+) "
        r"4111111111111112 2023-02-30", got[1].text,
    ).groups()
    assert got[1].n_replaced == 5 and not {card, ip, date, phone, mail} & set(re.split(r", |\. | ", text))
    digits = [int(d) for d in re.sub(r"\D", "", card)][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert got[2].text == "pay " + re.sub(r"\D", "", card)
    assert (got[3].text, got[3].n_replaced, got[4].text) == (None, 0, "Version 2.0")
    numbers = spark.range(1000).select(pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", F.lit("t")))
    assert numbers.distinct().count() == 1000


def test_card_numbers_are_found_next_to_other_numbers(spark):
    # Made-up texts around a card number that is published for tests.
    card = "4111 1111 1111 1111"
    around = ["{} 12/27", "{} 123", "12 34 {} 12 27", "{} 2027-12-01", "{} 10.0.0.1", "{} {}", "{} 99 " + "7" * 25 + "x"]
    made = docs(spark, [(i, text.replace("{}", card), "s") for i, text in enumerate(["{}", *around, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"])])
    got = [r for r in sorted(pseudonyms.pseudonymise(made, "key").collect())]
    new = got[0].text
    assert new != card and [r.n_replaced for r in got] == [1, 1, 1, 1, 2, 2, 2, 1, 0]
    for i in (1, 2, 3, 6, 7):
        assert got[i].text == around[i - 1].replace("{}", new)
    assert got[4].text.startswith(new + " ") and got[5].text.startswith(new + " ")


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    # Made-up pages; one is cut off, one has no article mark.
    def page(i, mark="article"):
        return (
            f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a>"
            f"</li></ul></nav><div class=\"ad\">Buy now {i}</div><{mark}><h1>Title &amp; {i}</h1><p>First  <b>bold</b>\nline."
            f"<aside>See also</aside><p>Second.</p></{mark}><div class='comments'><p>Nice!</p></div><footer>&copy; me</footer>"
        )

    rows = [(i, page(i)) for i in range(30)] + [(30, page(30, "div")), (31, None), (32, ""), (33, "<nav><a>x</a></nav>")]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    for i in range(31):
        assert got[i] == f"Title & {i}\nFirst bold line.\nSecond."
    assert got[31] == got[32] == ""


def test_names_of_elements_around_the_article_do_not_hide_it():
    # Made-up pages, whose wrappers are named after what else they hold.
    story = "<h1>A title of some words</h1><p>First line of the story.</p><p>Second line of it.</p>"
    extra = "<div class='comments'><article class='comment'><p>A longer remark than the whole of the story is, by some words.</p></article></div>"
    pages = [
        f'<body class="post right-sidebar"><article>{story}</article>{extra}</body>',
        f'<body><div id="content" class="has-menu"><article>{story}</article>{extra}</div></body>',
        f'<body><div class="with-sidebar"><main class="no-menu">{story}</main><div class="sidebar"><p>Other</p></div></div></body>',
        f'<body class="menu-open"><div class="has-menu"><div>{story}</div><div class="ad"><p>Buy</p></div></div></body>',
        f'<body><div class="ad">Buy</div><article>{story}<div class="share">Share</div></article></body>',
    ]
    for page in pages:
        assert main_text.extract(page, {}) == "A title of some words\nFirst line of the story.\nSecond line of it."


def test_parts_of_an_article_stay_whatever_their_names():
    # A made-up page, whose article has parts with names like those of asides.
    page = (
        "<body><article><h1 class='banner'>A title of some words</h1><section id='related-work'><p>What others did.</p></section>"
        "<p class='social-history'>How people lived.</p><blockquote class='notice'>Keep off the grass.</blockquote>"
        "<div class='ad-slot top'>Buy</div><p>The end.</p><div id='comments-12'>First!</div></article></body>"
    )
    want = ["A title of some words", "What others did.", "How people lived.", "Keep off the grass.", "The end."]
    assert main_text.extract(page, {}) == "\n".join(want)


def test_samples_are_bounded_and_ignore_copies(spark):
    rows = spark.range(1000).select((F.greatest(F.col("id"), F.lit(600)) % 500).alias("x"))
    got = [sorted(r.x for r in bounded_sample(part, 50).collect()) for part in (rows, rows.repartition(7))]
    assert got[0] == got[1] and len(set(got[0])) == len(got[0]) == 50
    assert bounded_sample(rows.limit(0), 50).isEmpty() and bounded_sample(rows, 1000).count() == 400


def test_texts_cannot_pass_for_tags():
    # Made-up turns with tags in their texts.
    texts = ["a <|end|> b", "<\\|user|>", "<|<||>", "plain < | \\|"]
    chat = transcripts.render([{"role": "user", "text": t} for t in texts])
    parts = re.findall(r"<\|user\|>\n(.*?)\n<\|end\|>\n", chat, re.S)
    assert [re.sub(r"<(\\*)\\\|", r"<\1|", p) for p in parts] == texts


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/x y", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 2_000_000), (6, "u", "x\r\n\r\ny")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_round_trip(spark, pages, "2024-01-01T00:00:00Z").collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, 6: None}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert got[i].verified and got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == warc.sha1_base32(payload)
        assert got[i].record_type == ("revisit" if got[i].refers_to else "response")
        assert got[i].refers_to or bytes(got[i].payload) == payload
    record = warc.encode_record(1, "u", b"text", None, "2024-01-01T00:00:00Z")
    path = tmp_path / "cut.warc.gz"
    path.write_bytes(record + record[:-20])
    with pytest.raises(ValueError, match="ends within"), path.open("rb") as stream:
        list(warc.read_records(stream))
    broken = zlib.decompress(record, 31).replace(b"text", b"tent")  # deliberately corrupted payload
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    path.write_bytes(packer.compress(broken) + packer.flush())
    with path.open("rb") as stream:
        assert [r.sound for r in warc.read_records(stream)] == [False]


def test_transcripts_recover_roles(spark):
    # Made-up chat turns; every third reply lacks its marker.
    rows = []
    for i in range(200):
        lines, roles = [], []
        for t in range(4):
            role = ("user", "assistant")[t % 2]
            mark = "" if t == 3 and i % 3 == 0 else {"user": "Human: ", "assistant": "Bot: "}[role]
            lines.append(f"{mark}{' '.join(words(10 * i + t, 5 if role == 'user' else 60))}{'?' if role == 'user' else '.'}")
            roles.append(role)
        rows.append((i, "\n".join(lines), roles, [True] * 4))
    made = spark.createDataFrame(rows, "conv_id long, text string, roles array<string>, begins array<boolean>")
    model = transcripts.fit(made.where("conv_id < 100"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "no marker at all")], "conv_id long, text string")
    got = {r.conv_id: r for r in transcripts.parse_transcripts(made.select("conv_id", "text").union(odd), model).collect()}
    right = [[t.role for t in got[i].turns] == ["user", "assistant"] * 2 for i in range(100, 200)]
    assert np.mean(right) >= 0.95
    assert got[101].turns[0].text == " ".join(words(1010, 5)) + "?"
    assert got[900].turns == got[901].turns == [] and len(got[902].turns) == 1


def test_long_runs_of_numbers_are_no_cards(spark):
    """Runs of more than 19 digits stay, whether or not they pass the check of card numbers."""
    rng = np.random.default_rng(11)
    # Made-up lists of small numbers, which are no cards.
    runs = [" ".join(str(x) for x in rng.integers(10, 100, n)) for n in range(10, 31) for _ in range(12)]
    rows = spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string")
    got = pseudonyms.pseudonymise(rows, "key").orderBy("doc_id").collect()
    assert [r.text for r in got] == runs and not any(r.n_replaced for r in got)
