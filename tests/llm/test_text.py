"""Text operators against plain Python readings.  All texts are made up for the tests."""

import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from martkit.llm import language, lines, mixing, quality, rules

TEXTS = "doc_id long, text string"


def test_later_copies_of_line_runs_are_deleted(spark):
    rng, least = random.Random(3), 18
    stock = ["aaaa bb", "cc dddd ee", "x", "yy yy yy yy", "zzz", "q w e r t y", ""]
    rows = [(i, "\n".join(rng.choice(stock) if rng.random() < 0.93 else f"u{rng.random()}"
                          for _ in range(rng.randrange(14)))) for i in range(50)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, rows[0][1])]
    seen, expected = set(), {}
    for key, text in rows:
        split = (text or "").split("\n")
        filled = [i for i, line in enumerate(split) if line]
        gone = set()
        for a in range(len(filled)):
            for b in range(a + 1, len(filled) + 1):
                run = tuple(split[i] for i in filled[a:b])
                if sum(map(len, run)) >= least:
                    gone.update(filled[a:b] if run in seen else ())
                    seen.add(run)
        expected[key] = None if text is None else "\n".join(x for i, x in enumerate(split) if i not in gone)
    found = lines.delete_repeated_lines(spark.createDataFrame(rows, TEXTS), least).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    kinds = {"aa": ["lorum", "ipsa", "dola"], "bb": ["kryx", "wyzt", "gruk"]}
    rows = [(" ".join(rng.choices(words, k=30)), lang) for lang, words in kinds.items() for _ in range(20)]
    profiles = language.learn_profiles(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    assert profiles.identify("Ipsa DOLA lorum")[0] == "aa" and profiles.identify("gruk, wyzt")[0] == "bb"
    assert profiles.identify(None) == profiles.identify("12 !") == ("und", 0.0)
    empty = language.learn_profiles(spark.createDataFrame([], "text string, lang string"))
    assert empty.identify("ipsa") == ("und", 0.0)


def test_copies_of_a_text_do_not_crowd_out_a_language(spark):
    # one text of each language, in many copies
    rows = [(f"{word} {word}o", word) for word in ("lorum", "kryx", "dola", "wyzt", "gruk") for _ in range(40)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=2)
    assert profiles.languages == ("dola", "gruk", "kryx", "lorum", "wyzt")


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(7)
    votes = {f"p{i}": rng.choice([0.0, 1.0, 5.0, 33.3, 900.0]) * rng.random() for i in range(30)}
    for seats in (0, 3, 17, 500):
        best = sorted(((-v / (2 * j - 1), p, j) for p, v in votes.items() if v for j in range(1, seats + 1)))[:seats]
        rows = spark.createDataFrame([(0, p, v, seats) for p, v in votes.items()],
                                     "g int, party string, votes double, seats long")
        found = {r.party: r.quota for r in mixing.apportion(rows, "g", "party").collect()}
        assert found == {p: Counter(x[1] for x in best)[p] for p in votes}


def test_mix_nears_its_targets(spark):
    rows = [(i, None if i % 5 == 4 else f"s{i % 5}", "w " * (i % 37 * 20)) for i in range(400)] + [(900, "s0", None)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), [5, 2, 1])
    rows = found.collect()
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows) and len(rows) == 401
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    texts = mixing.taken_texts(found).groupBy("doc_id").agg({"text": "collect_list"}).collect()
    words = {k: sum(len(t.split()) for t in v) for k, v in texts}
    assert words == {r.doc_id: r.taken for r in rows if r.taken}


def test_training_texts_are_taken_whole(spark):
    rows = [(i, f"s{i % 3}", " ".join([f"d{i}"] * (i % 37 * 5 + 1)), "en", 0) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, lang string, n_chars long")
    texts = {r[0]: r[2] for r in rows}
    found = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert all(r.text == texts[r.doc_id] for r in found)
    assert max(Counter(r.doc_id for r in found).values()) == 2
    words = Counter()
    for r in found:
        words[r.source] += len(r.text.split())
    whole = sum(len(t.split()) for t in texts.values())
    assert [words[f"s{i}"] / whole for i in range(3)] == pytest.approx([5 / 8, 2 / 8, 1 / 8], rel=0.03)


def test_few_documents_lie_at_the_end_of_a_quota(spark):
    rows = [(i, f"s{i % 3}", "w " * (i % 37 * 5 + 1)) for i in range(900)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), [5, 2, 1], 1.0)
    assert found.filter("taken % size > 0").count() <= 6


def test_rules_count_like_a_plain_reading(spark):
    rng = random.Random(4)
    texts = ["\n".join(" ".join(rng.choices(["a", "bb", "c#", "d|", "e f", "g."], k=rng.randrange(9)))
                       for _ in range(rng.randrange(12))) for _ in range(60)] + [None, "", " \n "]
    prose = "\n".join(f"The {i}th of these tells {i}x new {i}y things, {i * i}z." for i in range(20))
    rows = rules.judge_documents(spark.createDataFrame(list(enumerate([*texts, prose])), TEXTS)).collect()
    for r, text in zip(sorted(rows), [*texts, prose], strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        filled = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(filled) - len(set(filled)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    assert max(rows).kept and max(rows).clean_text == prose


def test_quality_learns_from_text_and_site(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["fine", "text", "here"], k=9)) + (" trash" if i % 4 == 0 else ""),
             "h" if i % 2 else None, "p") for i in range(200)] + [(999, None, "new", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(100)], "doc_id long, good boolean")
    found = {r.doc_id: r.kept for r in quality.judge_quality(documents, labels).collect()}
    assert all(found[i] == (i % 4 != 0) for i in range(200)) and len(found) == 201
    assert quality.judge_quality(documents, labels.limit(0)).count() == 201


def test_stages_take_odd_and_empty_tables(spark):
    prose = " ".join(f"word{i}" for i in range(40))
    rows = [(1, prose, "en", "a", 9), (2, prose, None, None, None), (None, prose + " more", "en", "a", 1),
            (3, None, "en", "a", 0), (4, "", None, "b", 0), (5, "une autre phrase", "fr", "b", 2)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for table in (rows + rows[-1:], []):
        docs = spark.createDataFrame(table, schema)
        for _, stage in corpus_pipeline.STAGES[:4]:
            docs = stage(spark, docs, "")
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            docs = spark.createDataFrame(docs.collect(), schema)
        assert docs.isEmpty() == (not table)


@pytest.mark.parametrize("letters, end", [
    ("कखगघचछजझटठडढतथदधनपफबभमयरलवसह", "।"), ("ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "."), ("اپچڈڑگںےہکی", "۔"),
    ("กขคงจฉชซญดตถทธนบปผฝพฟมยรลวสห", ""), ("абвгдежзиклмнопрстуфхцч", "!"), ("αβγδεζηθικλμνξοπρστυφχψω", ";"),
    ("abcdefghijklmnopqrstuvwxyz", "."), ("あいうえおかきくけこさしすせそ", "。")])
def test_prose_of_any_script_passes_the_rules(spark, letters, end):
    rng = random.Random(7)
    words = ["".join(rng.choices(letters, k=rng.randrange(3, 9))) for _ in range(240)]
    paragraphs = [" ".join(words[i:i + 40]) + end for i in range(0, 240, 40)]
    wrapped = "\n".join("\n".join(textwrap.wrap(p, 72)) for p in paragraphs)
    rows = rules.judge_documents(spark.createDataFrame([(1, "\n".join(paragraphs)), (2, wrapped)], TEXTS)).collect()
    assert [(r.kept, len(r.clean_text.split())) for r in rows] == [(True, 240)] * 2


def test_texts_in_large_scripts_stay_in_the_pipeline(spark):
    rng = random.Random(8)
    texts = ["".join(chr(0x4E00 + int(rng.paretovariate(0.6)) % 3000) for _ in range(rng.randrange(30, 100))) for _ in range(60)]
    rows = [(i, t, "zh", "a", len(t or "")) for i, t in enumerate([*texts, "123 456", "", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(60))
