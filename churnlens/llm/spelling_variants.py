"""Grouping spelling variants of words by PartEnum signatures.

A word is a set of letters, repeated letters counted apart (the second "e" is
another element than the first). One inserted, deleted or replaced letter
changes this set in two elements at most: a Hamming distance of two. So if the
elements are dealt into parts by a hash, the words of such a pair agree in all
parts but two. Each word gets a signature for every choice of parts to leave
out; equal signatures meet in a join, and the edit distance decides.

Two facts keep signatures rare. A pair differs in length by one letter and one
element, or not at all and in two elements. And the edit lies in one half of
the word, so the letters of the other half are part of the signature.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.store import written
from churnlens.llm.words import bind

PARTS_REPLACED = 4  # parts for words of equal length, of which two are left out
PARTS_ADDED = 3  # parts for words that differ by one letter, of which one is left out
SHORTEST = 5  # letters of a word that is grouped, at least
RAREST = 3  # occurrences, at least
DOMINANCE = 2  # a form occurs this many times as often as its variant, at least


def letter_runs(docs: DataFrame, doc: str = "doc_id", text: str = "text", letters: str = "A-Za-z\\u00C0-\\u00FF") -> DataFrame:
    """``doc_id`` and ``word`` of every run of ``letters``, with A to Z in lower case. Null texts have none."""
    runs = docs.select(F.col(doc).alias("doc_id"), F.explode(F.regexp_extract_all(text, F.lit(f"[{letters}]+"), 0)).alias("word"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return runs.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", upper, upper.lower())).otherwise(F.col("word")))


def _elements(word: Column) -> Column:
    """Hashes of the letters, the n-th occurrence of a letter apart from the others."""
    letters = F.array_sort(F.regexp_extract_all(word, F.lit("(?s)."), 0))
    return bind(letters, lambda a: F.transform(a, lambda c, i: F.xxhash64(c, i - F.array_position(a, c))))


def _without(elements: Column, parts: int, left_out: int) -> list[Column]:
    """What remains of ``elements`` for each choice of parts to leave out."""
    def rest(choice: tuple[int, ...]) -> Column:
        return F.filter(elements, lambda e: ~F.pmod(e, F.lit(parts)).isin(*choice))

    return [rest(choice) for choice in combinations(range(parts), left_out)]


def _signatures(word: Column, elements: Column) -> Column:
    """Signatures of a word; those of a near word include an equal one."""
    length, out = F.length(word), []
    # With words as long as itself, with longer ones, and with shorter ones.
    for kind, parts, left_out, shorter in (("=", PARTS_REPLACED, 2, 0), ("+", PARTS_ADDED, 1, 0), ("+", PARTS_ADDED, 1, 1)):
        least = length - shorter
        half = F.floor(least / 2).cast("int")
        ends = F.substring(word, F.lit(1), half), F.substring(word, length - (least - half) + 1, least - half)
        for i, rest in enumerate(_without(elements, parts, left_out)):
            out += [F.xxhash64(F.lit(f"{kind}{i}{side}"), least, end, rest) for side, end in enumerate(ends)]
    return F.array(*out)


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair (``word``, ``near``, ``near_n``) of ``words`` (``word``, ``n``) at an edit distance of one."""
    keyed = words.select("word", "n", F.explode(bind(_elements(F.col("word")), lambda e: _signatures(F.col("word"), e))).alias("key"))
    other = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Spark takes a word with its signatures to be as small as the word, and would broadcast them all through the driver.
    pairs = keyed.join(other.hint("merge"), "key").where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    back = pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select("word", "near", "near_n").union(back)


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to (``root``), found by jumping twice as far each time."""
    steps = written(forms.select("word", F.col("form").alias("root")).where("root is not null"), "variant-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            return steps
        jumped = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        steps = written(jumped, "variant-roots")


def spelling_variants(words: DataFrame, word: str = "word") -> DataFrame:
    """Each word with the more frequent word it is a variant of.

    ``words`` has one row per occurrence. Words of at least ``SHORTEST`` letters
    and ``RAREST`` occurrences (``n``) are returned, each once. Two are near if one
    letter is inserted, deleted or replaced (``n_near``: how many are). ``form`` is
    the most frequent near word, the first in code-point order among equals, if it
    occurs (``form_n``) ``DOMINANCE`` times as often; else null. ``root`` is reached
    by following forms to the last. Null words are left out.
    """
    counted = words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    known = written(counted.where((F.col("n") >= RAREST) & (F.length("word") >= SHORTEST)), "variant-words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    told = known.join(near_words(known).groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    variant = -F.col("best.minus") >= DOMINANCE * F.col("n")
    forms = written(
        told.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(variant, F.col("best.near")).alias("form"), F.when(variant, -F.col("best.minus")).alias("form_n"),
        ),
        "variant-forms",
    )
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
