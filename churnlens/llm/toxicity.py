"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, accents, look-alike letters of other scripts and
digits written for letters all become plain Latin letters, and everything else
a space. An Aho-Corasick automaton then finds lexicon entries at word starts.
Matches inside an exception phrase do not count. The summed weights, normalised
by length, give the score through a fitted logistic curve.

Lexicon and exceptions are learned from labelled rows: entries are words and
word beginnings that toxic texts hold far more often than others.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.store import bound_batches, fold_of, labelled_sample, read_table, written

FIT_ROWS = 20_000  # labelled texts that the lexicon and the curve are fitted on, at most
LEXICON_SIZE = 5_000  # entries kept, strongest first
SHORTEST, LONGEST = 4, 12  # characters of a lexicon entry; a final space marks a word end

# Letters of other scripts that look like a Latin letter.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o", "ß": "ss", "æ": "ae", "œ": "oe",
}
# Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "l", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "l", "|": "l"}
# One letter for those that "1", "!" and "|" can all stand for.
MERGED = {"i": "l"}


def _fold_table() -> dict[int, str]:
    table = {}
    for code in [*range(0x250), *range(0x370, 0x530), *range(0x1E00, 0x2000), *range(0xFF01, 0xFF5F)]:
        plain = unicodedata.normalize("NFKD", chr(code)).lower()
        letters = "".join(SUBSTITUTES.get(c, LOOKALIKES.get(c, c)) for c in plain if not unicodedata.combining(c))
        folded = "".join(MERGED.get(c, c) for c in letters)
        table[code] = folded if folded.isascii() and folded.isalpha() else " "
    return table | {c: "" for c in (0xAD, *range(0x300, 0x370), *range(0x200B, 0x2010), 0x2060, 0xFEFF)}


FOLDED = _fold_table()
SIGNS = re.compile(r"[!$@|]+(?![^\W\d_])")


def fold(text: str) -> str:
    """``text`` in plain lower-case letters and spaces, with a space at both ends."""
    return f" {SIGNS.sub(' ', text).translate(FOLDED)} "


@dataclass(frozen=True)
class ToxicityModel:
    """Folded entries with weights, folded exception phrases, and the score's logistic coefficients."""

    lexicon: dict[str, float]
    exceptions: tuple[str, ...] = ()
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)
    _built: list = field(default_factory=list, compare=False, repr=False)

    def __getstate__(self):
        return {"lexicon": self.lexicon, "exceptions": self.exceptions, "curve": self.curve, "_built": []}

    def _automaton(self):
        if not self._built:
            import ahocorasick

            automaton = ahocorasick.Automaton()
            for phrase in self.exceptions:
                automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
            for entry, weight in self.lexicon.items():
                automaton.add_word(f" {entry}", (len(entry) + 1, weight))
            automaton.make_automaton()
            self._built.append(automaton)
        return self._built[0]

    def features(self, text: str) -> tuple[float, float]:
        """Summed weight of the matches, and the same per hundred characters."""
        if not self.lexicon:
            return 0.0, 0.0
        found = [(end, end - length + 1, weight) for end, (length, weight) in self._automaton().iter(fold(text))]
        # From the last match back, an exception that began no later than a match and ends no earlier covers it.
        total, covered_from = 0.0, len(text) * 2 + 2
        for _, start, weight in sorted(found, key=lambda match: (-match[0], match[2] is not None)):
            if weight is None:
                covered_from = min(covered_from, start)
            elif start < covered_from:
                total += weight
        return math.log1p(total), math.log1p(100 * total / (len(text) + 100))

    def score(self, text: str) -> float:
        a, b, c = self.curve
        x, y = self.features(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * x + c * y))))


def _terms(text: str) -> set[str]:
    return {
        word[:n] for w in set(fold(text).split()) for word in [f"{w} "] for n in range(SHORTEST, min(len(word), LONGEST) + 1)
    }


def _lexicon(counts: pd.DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Entries whose toxic share can't be chance, given how many were tried; none that only extends another."""
    if not toxic or not clean or counts.empty:
        return {}
    t, c = counts.toxic.to_numpy(float), counts.clean.to_numpy(float)
    share, n = toxic / (toxic + clean), t + c
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = 2 * (t * np.log(t / (n * share)) + np.where(c > 0, c * np.log(c / (n * (1 - share))), 0))
    weight = np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1))
    good = (gain > 2 * math.log(len(counts)) + 4) & (weight > 1.5)
    picked = dict(zip(counts.term[good], zip(weight[good], t[good])))
    extended = Counter()
    for term, (_, support) in picked.items():
        extended[term[:-1]] = max(extended[term[:-1]], support)
    lexicon: dict[str, float] = {}
    for term, (w, support) in sorted(picked.items(), key=lambda x: len(x[0])):
        if extended[term] < 0.9 * support and not any(term[:n] in lexicon for n in range(SHORTEST, len(term))):
            lexicon[term] = float(w)
    return dict(sorted(lexicon.items(), key=lambda x: -x[1])[:LEXICON_SIZE])


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a small ridge."""
    a = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.05 * np.eye(3), a.T @ (y - p) - 0.05 * w)
    return tuple(map(float, w))


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn lexicon, exceptions and curve from at most about ``FIT_ROWS`` labelled texts.

    Rows without a label are left out and a null text is empty. Without both
    labels the lexicon is empty and every text gets the same low score.
    """
    bound_batches(labelled)
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("toxic")).dropna()

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            seen = (Counter(), Counter())
            for t, y in zip(b.text, b.toxic):
                seen[y > 0].update(_terms(t))
            terms = list(seen[0].keys() | seen[1].keys())
            if terms:
                yield pd.DataFrame({"term": terms, "toxic": [seen[1][t] for t in terms], "clean": [seen[0][t] for t in terms]})

    total = {bool(r.toxic): r["count"] for r in rows.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    counts = (
        rows.mapInPandas(count_terms, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 3")
        .toPandas()
    )
    lexicon = _lexicon(counts, total.get(True, 0), total.get(False, 0))
    model = ToxicityModel(lexicon, _exceptions(rows, lexicon))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.array([model.features(t) for t in b.text]).reshape(-1, 2)
            yield pd.DataFrame({"total": x[:, 0], "dense": x[:, 1], "toxic": (b.toxic > 0).astype(float)})

    known = rows.mapInPandas(measure, "total double, dense double, toxic double").toPandas()
    if not lexicon:
        return model
    return ToxicityModel(lexicon, model.exceptions, _curve(known[["total", "dense"]].to_numpy(), known.toxic.to_numpy()))


def _exceptions(rows: DataFrame, lexicon: dict[str, float]) -> tuple[str, ...]:
    """Two-word phrases around an entry that clean texts hold repeatedly and toxic ones hardly ever."""
    finder = ToxicityModel(lexicon)

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = []
            for t, y in zip(b.text, b.toxic):
                if finder.features(t)[0]:
                    words = fold(t).split()
                    starts = [any(f"{w} "[:n] in lexicon for n in range(SHORTEST, LONGEST + 1)) for w in words]
                    near = {f"{words[i]} {words[i + 1]}" for i in range(len(words) - 1) if starts[i] or starts[i + 1]}
                    found += [(p, int(y > 0)) for p in near]
            yield pd.DataFrame(found, columns=["phrase", "toxic"])

    if not lexicon:
        return ()
    found = (
        rows.mapInPandas(phrases, "phrase string, toxic int")
        .groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .where("n >= 5 and toxic * 20 <= n")
        .orderBy(F.desc("n"), "phrase").limit(LEXICON_SIZE)
    )
    return tuple(r.phrase for r in found.collect())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the score of each whole text, 0 to 1. A null text scores as an empty one."""
    bound_batches(docs)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn(into, score(F.coalesce(F.col(text), F.lit(""))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document after learning from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 5) == 0
    known = labelled_sample(docs, read_table(spark, data_dir, "labels").where(~held_out), "toxic", FIT_ROWS)
    scored = score_toxicity(docs, fit_toxicity(written(known, "toxicity-sample")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
