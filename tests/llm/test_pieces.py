"""Sentence pieces against the library that the vocabulary belongs to.  All texts are made up for the tests."""

import os
import random
from array import array

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martkit.llm.pieces import PieceEncoder, piece_ids, piece_text

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def texts(library):
    rng = random.Random(8)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    yield from ["", " ", "\n", "\0", "<s>", "</s> <unk>", "<0x41>", "a▁b", "x" * 3000, "日本語" * 400, "é ﬁ Ⅳ ²3½",
                "no-space" * 300, "😀🏽‍", "�"]
    yield from ("a" * n + " " * n for n in range(40))
    for _ in range(4000):
        yield "".join(rng.choices(pieces, k=rng.randrange(1, 12)))
        yield "".join(rng.choices("aeinstr  .", k=rng.randrange(60)))
        yield "".join(rng.choices(" =-/.\n\t*#a10", k=rng.randrange(60)))
        yield "".join(chr(rng.randrange(1, 0x3000)) for _ in range(rng.randrange(9)))


def test_ids_and_texts_are_those_of_the_library(library):
    encoder = PieceEncoder(MODEL)
    for text in texts(library):
        ids = [library.bos_id(), *library.encode(text), library.eos_id()]
        assert array("I", encoder.encode(text)).tolist() == ids, text
        assert encoder.decode(array("I", ids).tobytes()) == library.decode(ids), text


def test_plain_runs_are_merged_without_a_search(library, monkeypatch):
    encoder, rng = PieceEncoder(MODEL), random.Random(10)
    monkeypatch.setattr(encoder, "_search", lambda run, taken: pytest.fail(run))
    for longest in (9, 9, 9, 3000):
        text = " ".join("".join(rng.choices("aeinorstéü日,.", k=rng.randrange(1, longest))) for _ in range(500))
        assert array("I", encoder.encode(text)).tolist() == [library.bos_id(), *library.encode(text), library.eos_id()]


def test_any_ids_are_decoded(library):
    encoder, rng = PieceEncoder(MODEL), random.Random(9)
    for _ in range(5000):
        ids = [rng.choice([rng.randrange(300), rng.randrange(library.get_piece_size())]) for _ in range(rng.randrange(8))]
        assert encoder.decode(array("I", ids).tobytes()) == library.decode(ids), ids


def test_whole_columns(spark, library):
    rows = [(i, t) for i, t in enumerate([None, "", "Some  words. ", "Some  words. ", "y" * 20000])]
    table = spark.createDataFrame(rows, "ids long, text string")
    found = table.select("ids", piece_ids(F.col("text"), MODEL).alias("found")) \
        .select("ids", "found", piece_text(F.col("found"), MODEL).alias("text")).collect()
    for i, ids, text in found:
        assert array("I", bytes(ids)).tolist() == [1, *library.encode(rows[i][1] or ""), 2]
        assert text == (rows[i][1] or "")
    assert table.filter("false").select(piece_ids(F.col("text"), MODEL)).collect() == []


def test_words_of_many_texts_are_merged_once(library, monkeypatch):
    encoder, merge, merged = PieceEncoder(MODEL), PieceEncoder._merge, []
    monkeypatch.setattr(encoder, "_merge", lambda runs: merged.extend(runs.to_pylist()) or merge(encoder, runs))
    rows = ["one two", None, "two  one two", "", "two 漢𝔘 one", *["one two"] * 50]
    found = encoder.encode_all(pa.array(["left out", *rows])[1:]).to_pylist()
    assert [array("I", ids).tolist() for ids in found] == [library.encode(text or "") for text in rows]
    assert merged.count("▁one") == merged.count("▁two") == 1 and "▁left" not in merged
