"""Quality rules that clean lines first and then judge the document.

Each line is tested for punctuation, navigation, symbols and boilerplate.  Lines
that fail are removed; a document that loses too much of its text is rejected.
Everything is computed from a document's own row with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import SPACE, WORD

#: A paragraph ends in punctuation of its script, perhaps within quotes or brackets.
PARAGRAPH_END = r"""[\p{Po}&&[^#%&*@/\\]][\p{Pf}\p{Pi}\p{Pe}\p{Po}]*\s*$"""
#: Scripts whose texts need not mark the end of a sentence.
UNMARKED_SCRIPTS = r"[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
#: Characters from which on a line is a paragraph or part of a wrapped one.
LONG_LINE = 60
#: By how many characters lines of one wrapped paragraph differ at most.
WRAP_SLACK = 12
#: Separators between the links of a menu or a breadcrumb trail.
MENU_MARKS = r"[|»›•·→]"
#: Characters that prose rarely uses.
SYMBOLS = r"[#*$%&|<>{}\\^~=_]"
#: Phrases of notices and page furniture rather than of a text.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|"
               r"enable javascript|subscribe to our newsletter|lorem ipsum|click here to|"
               r"alle rechte vorbehalten|datenschutzerklärung|newsletter abonnieren|"
               r"tous droits réservés|politique de confidentialité|mentions légales|"
               r"todos los derechos reservados|política de (?:privacidad|cookies)|aviso legal)\b")


def _failed_line(line: Column, following: Column) -> Column:
    """Whether a line with a word fails a rule.  Densities are measured against its length.

    A paragraph may be wrapped: then a long line goes on in the ``following`` one, which starts within a sentence or
    is about as long.
    """
    length = F.length(line)
    wrapped = F.coalesce(following.rlike(r"^[\s\p{P}]*[\p{Ll}\p{Lo}]") | (F.abs(F.length(following) - length) <= WRAP_SLACK),
                         F.lit(False))
    unfinished = (length >= LONG_LINE) & ~F.substring(F.rtrim(line), -6, 6).rlike(PARAGRAPH_END) & ~wrapped \
        & ~line.rlike(UNMARKED_SCRIPTS)
    menu = F.regexp_count(line, F.lit(MENU_MARKS)) * 30 >= length
    symbols = F.regexp_count(line, F.lit(SYMBOLS)) * 12 >= length
    shouting = (length >= 15) & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}")
    return unfinished | menu | symbols | shouting | ((length < 250) & line.rlike(BOILERPLATE))


def judge_documents(documents: DataFrame, min_words: int = 50, max_repeated: float = 0.5,
                    max_lost: float = 0.5) -> DataFrame:
    """A row for each document with its counts, its cleaned text and two verdicts.

    Needs ``doc_id`` and ``text``; returns only the columns named here.  ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line) and ``n_repeat_words`` (words inside three-word windows that occur
    more than once) describe the whole text.  ``base_failed``: fewer than ``min_words``
    words, or more than ``max_repeated`` of them repeated.  ``clean_text`` has the
    lines that pass; ``kept`` is false if ``base_failed`` or if the removed lines held
    more than ``max_lost`` of the words.

    A null text counts as empty: all counts 0, ``base_failed`` true.  Repeated rows are
    judged each on its own.
    """
    text = F.coalesce("text", F.lit(""))
    step = documents.select(
        "doc_id", text.alias("text"),
        F.array_remove(F.split(text, f"{SPACE}+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    step = step.withColumn("n_words", F.size("words").cast("long"))
    step = step.withColumn("windows", F.when(F.col("n_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))))
    # Only documents in which some window repeats need the positions of the windows.
    step = step.withColumn("placed", F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    step = step.withColumn("starts", F.array_sort(F.transform(
        F.filter("placed", lambda x, i: (x["h"] == F.get("placed", i - 1)["h"])
                 .__or__(x["h"] == F.get("placed", i + 1)["h"])), lambda x: x["i"])))
    # A window adds its three words, less those that the window before it has covered.
    covered = F.aggregate(F.transform("starts", lambda s, i: F.least(
        F.lit(3), s - F.coalesce(F.get("starts", i - 1), F.lit(-3)))), F.lit(0), lambda a, b: a + b)
    step = step.select(
        "doc_id", "n_words", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("lines", lambda line, i: ~_failed_line(line, F.get("lines", i + 1))), "\n").alias("clean_text"))
    step = step.withColumn("base_failed", (F.col("n_words") < min_words)
                           | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    left = F.regexp_count("clean_text", F.lit(WORD))
    return step.withColumn("kept", ~F.col("base_failed")
                           & (F.col("n_words") - left <= max_lost * F.col("n_words")))
