"""The comparison of sources against plain counting.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from martkit.llm import divergence
from martkit.llm.divergence import compare_sources

SCHEMA = "count long, lang string, source string, text string, split string"


def plain(rows, least, top):
    docs, groups = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, _ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = ["".join(c.lower() if c < "\x80" else c for c in w) for w in words]
        docs[lang or ""].update(set(words))
        groups[lang or "", source or ""].update(words)
    out = set()
    for (lang, source), own in groups.items():
        kept = [w for w, n in docs[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (counts[w] + 5) // total for w in kept}

        p, q = shares(own), shares(sum((c for (x, _), c in groups.items() if x == lang), Counter()))
        parts = {"pair": [], "term": [(p[w] - q[w], w) for w in kept if own[w] and p[w] > q[w]]}
        for (other_lang, other), counts in groups.items():
            if other_lang == lang and other != source:
                r = shares(counts)
                parts["pair"].append((sum(abs(p[w] - r[w]) for w in kept), other))
        for part, found in parts.items():
            found.sort(key=lambda f: (-f[0], f[1].encode()))
            found = found[:top] if part == "term" else found
            out.update((lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found))
    return out


@pytest.mark.parametrize("digest", [xxh64_intdigest, lambda term: len(term) % 3])
def test_shares_are_exact_even_if_digests_clash(spark, digest):
    rng = random.Random(6)
    words = ["The", "the", "of", "Ärger", "ärger", "x1y", "don't", "日本", "naïve"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(i, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "", None, "Z"]),
             rng.choice([None, "", " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(30)))]), "x")
            for i in range(400)]
    rows += [(0, "xx", "lonely", "few words", None), (0, "yy", "a", "few", None), (0, "yy", "b", None, None)]
    rows.append((1, "en", "a", "the " * 20000 + "of " * 9, None))
    found = compare_sources(spark.createDataFrame(rows, SCHEMA), 12, 4, digest).collect()
    assert {tuple(r) for r in found} == plain(rows, 12, 4)
    assert len(found) == len(set(found))


def test_no_documents(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_word_is_counted_in_few_tasks_for_each_source(spark, monkeypatch):
    stored = {}

    class Noted(divergence.Scratch):
        def store(self, name, df):
            stored[name] = super().store(name, df)
            return stored[name]

    monkeypatch.setattr(divergence, "Scratch", Noted)
    rows = [(i, "en", f"s{i % 5}", "one two three", None) for i in range(4000)]
    mixed = spark.createDataFrame(rows, SCHEMA).repartition(40)
    assert compare_sources(mixed).count() == 5 * 4
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert stored["parts"].filter("digest IS NOT NULL").count() <= 3 * (5 + tasks) < 3 * 5 * 40
