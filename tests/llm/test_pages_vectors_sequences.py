"""Pages, vectors, packing and sharding.  All inputs are made up for the tests."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martkit.llm import html, neighbours, packing, sharding

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_main_text_without_furniture(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>if (a < b) "</p>"</script></head><body>
    <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>First   line<br>goes on<p>Second <b>bold</b> one
    <form><input>Name</form><div class="ad">Buy</div></article>
    <section id="comments">Nice!</section><footer>&copy; me</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "just words")], "page_id long, html string")
    weights = html.learn_weights(pages)
    found = dict(pages.select("page_id", html.extract_text(F.col("html"), weights)).collect())
    assert found == {1: "A & B\n\nFirst line goes on\n\nSecond bold one", 2: "", 3: "", 4: "just words"}


def test_nothing_of_an_article_is_lost_around_furniture_and_lists():
    weights = html.Weights(tags={"article": -3.0})
    intro, advert = "<h1>Title</h1><p>Some words before it.</p>", f"<div class='ad'>{'buy ' * 50}</div>"
    end = "<ul><li>one</li><li>two</li></ul><table><tr><td>a</td><td>b</td></tr></table>"
    text = ["Title", "Some words before it.", ("word " * 60).strip(), "one", "two", "a", "b"]
    for name in ("article", "div"):
        page = f"<div><a>Start</a></div><{name}>{intro}{advert}<p>{'word ' * 60}</p>{end}</{name}><div><a>More</a></div>"
        assert html.main_text(page, weights).split("\n\n") == text


@pytest.mark.parametrize("around, inside, lost", [
    ('<div class="container has-sidebar"><article>{}</article></div>', "<h1>Title</h1><p>{}</p>", ""),
    ('<div class="site header-fixed"><article>{}</article></div>', "<h1>Title</h1><p>{}</p>", ""),
    ("<form id='main-form'><main>{}</main></form>", "<h1>Title</h1><p>{}</p>", ""),
    ("<article>{}</article>", '<h2 class="section-header">Title</h2><p class="related-work">{}</p>', ""),
    ("<article>{}</article>", "<header><h1>Title</h1></header><p>{}</p>", ""),
    ("<article>{}</article>", '<h1><a title="A hidden gem">Title</a></h1><p>{}</p>', ""),
    ("<article>{}</article>", "<h1>Title</h1><p>{}</p>", '<ol class="comment-list"><li><article>Me too</article></li></ol>'),
    ("<article>{}</article>", "<h1>Title</h1><p>{}</p>", '<p hidden>Me</p><div class="site-header">Home</div><p style="display:none">x'),
])
def test_whole_articles_in_common_layouts(around, inside, lost):
    words = " ".join(f"word{i}" for i in range(40))
    page = "<body><nav><a>Home</a></nav>" + around.format(inside.format(words)) + lost + "<footer>End</footer>"
    for weights in (html.Weights(), html.Weights(tags={"article": -3.0, "div": -25.0})):
        assert html.main_text(page, weights) == f"Title\n\n{words}"


def test_all_sections_without_an_article_tag():
    parts = [f"Part {i} " + "has words " * (10 + i) for i in range(5)]
    page = "<div><a>Home</a></div>" + "".join(f"<section><p>{p}</p></section>" for p in parts) + "<section><a>More</a></section>"
    found = html.main_text(page, html.Weights(tags={"section": -25.0}))
    assert found.split("\n\n") == [p.strip() for p in parts]


def test_nearest_neighbours_reach_the_exact_ones(spark):
    rng = np.random.default_rng(0)
    rows = rng.standard_normal((10, 16)).repeat(60, axis=0) + rng.standard_normal((600, 16)) * 0.5
    rows[100:140] = rows[100]
    table = [(i, r.tolist()) for i, r in enumerate(rows)]
    table += [(700, None), (701, [0.0] * 16), (750, [float("nan")] * 16), (702, [None] * 16)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        near = np.round(unit @ unit[query], 12)
        near[query] = -2
        exact = np.lexsort((np.arange(600), -near))[:5].tolist()
        own = [r.vec_id for r in sorted(found) if r.query_id == query]
        assert len(own) == 5
        hits += len(set(own) & set(exact))
    assert hits >= 0.9 * 60 and len(found) == 60
    assert [r.vec_id for r in sorted(found) if r.query_id == 100] == [101, 102, 103, 104, 105]


def test_searches_widen_until_they_find_the_nearest(spark):
    rows = np.random.default_rng(1).standard_normal((3000, 32))
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    narrow = neighbours.Settings(neighbours=6, breadth=10, entries=20)
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 30 == 0, settings=narrow).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit[::30] @ unit.T
    near[np.arange(100), np.arange(0, 3000, 30)] = -2
    exact = {(30 * q, int(i)) for q, best in enumerate(np.argsort(-near, axis=1)[:, :5]) for i in best}
    assert len(exact & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(exact)


def test_what_a_short_search_misses_is_found_by_blocks(spark):
    # vectors without any structure, which a graph hardly helps to find
    rows = np.random.default_rng(3).standard_normal((900, 48))
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    short = neighbours.Settings(neighbours=3, orderings=1, rounds=1, breadth=6, entries=5, query_block=7, node_block=200)
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, settings=short).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    for query in range(0, 900, 50):
        near = unit @ unit[query]
        near[query] = -2
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == list(np.argsort(-near)[:5])


def test_words_encode_as_whole_texts_do():
    from tokenizers import Tokenizer

    whole, encoder = Tokenizer.from_file(TOKENIZER), packing.WordEncoder(TOKENIZER)
    for text in ("", " \n", "The café, naïve & ΣΑΣ İx it's 's 12ab", "Straße!! ***", "a\x1cb 中文", "été ok"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_words_of_many_texts_are_encoded_once(monkeypatch):
    from tokenizers import Tokenizer

    whole, encoder, seen = Tokenizer.from_file(TOKENIZER), packing.WordEncoder(TOKENIZER), []
    encode = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: seen.extend(words.to_pylist()) or encode(words))
    rows = ["One two, it's", None, "two,\nÉTÉ  one", "", "<|endoftext|>a <|EndOfText|>", *["one TWO,"] * 50]
    found = encoder.encode_all(pa.array(["left out", *rows])[1:]).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] \
        == [whole.encode(text or "", add_special_tokens=False).ids for text in rows]
    assert seen.count("one") == seen.count("two,") == 1 and "left" not in seen


def test_made_up_words_encode_as_the_tokenizer_does_in_bounded_memory(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "_KNOWN_WORDS", 20_000)
    whole, encoder, rng = Tokenizer.from_file(TOKENIZER), packing.WordEncoder(TOKENIZER), np.random.default_rng(3)
    letters, held = np.array(list("aeinorstthéüß")), []
    tracemalloc.start()
    for i in range(16):
        words = ["".join(w) for w in rng.choice(letters, (5000, 9))]
        text = " ".join([*words, *(w * 9 + "!?," for w in words[:50])])
        ids = encoder.encode(text)
        if i < 2:
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        del words, text, ids
        held.append(tracemalloc.get_traced_memory()[0])
    tracemalloc.stop()
    assert max(held[8:]) < 1.1 * max(held[:8])


def test_pieces_fill_sequences_without_gaps(spark):
    texts = [(i, "word " * (i * 7 % 900)) for i in range(300)] + [(None, None)]
    encoded = spark.createDataFrame(texts, "doc_id long, text string") \
        .select("doc_id", packing.token_ids(F.col("text"), TOKENIZER, 1).alias("ids"))
    pieces = packing.cut_into_pieces(encoded, 512).withColumn("loss_tokens", F.col("length"))
    limits = packing.Limits(tokens=512, segments=8, loss_tokens=512)
    rows = packing.pack(pieces, limits).collect()
    assert sum(r.length for r in rows) == sum(len((t or "").split()) + 1 for _, t in texts)
    assert all(len(r.ids) == 4 * r.length for r in rows)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        filled, segments = sequences.get(r.sequence_id, (0, 0))
        assert r.offset == filled
        sequences[r.sequence_id] = (filled + r.length, segments + 1)
    assert all(filled <= 512 and segments <= 8 for filled, segments in sequences.values())
    assert sum(r.length for r in rows) > 0.97 * 512 * len(sequences)


def test_shards_are_even_and_stay_put(spark):
    names = [f"s{i}" for i in range(20)]
    before, after = (sharding.lookup_table(n) for n in (names, names[:-1]))
    assert np.ptp(np.bincount(before)) <= 1
    assert (before != after).mean() < 0.15
    rows = spark.range(1000).selectExpr("if(id < 500, null, id) key", "id", "'x' shard")
    placed = sharding.assign_shards(rows, ["key"], names)
    assert placed.columns == ["key", "id", "slot", "shard"]
    assert placed.count() == 1000 and placed.filter("key is null").select("shard").distinct().count() == 20
