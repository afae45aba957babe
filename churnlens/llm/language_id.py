"""Language identification by unigram pieces summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A
word can be cut into pieces in many ways; a forward pass adds up all of them,
so no single segmentation decides. The probabilities are learned by expectation
maximisation from the words of labelled texts. Single bytes back up the
vocabulary, which gives every possible text a likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.piece_encoding import MARK, read_model
from churnlens.llm.store import bound_batches, fold_of, read_table
from churnlens.llm.word_hashes import BYTE_VALUES, LOWER, Block, blocks, mixed, return_memory
from churnlens.llm.words import words

FIT_TEXTS = 5_000  # labelled texts of each language that its probabilities are learned from, about
FIT_WORDS = 30_000  # most frequent words of each language among them
LONGEST_PIECE = 12  # bytes
LONGEST_WORD = 24  # bytes; a longer word is scored in parts of this length
LEAST_PROBABILITY = 1e-10  # keeps the product over a part of a word above zero
KNOWN_WORDS = 300_000  # scored words a task keeps
UNKNOWN = "und"


def vocabulary(model: bytes) -> list[bytes]:
    """The lower-case pieces of a SentencePiece model, with a space for the whitespace marker."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = (i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i)))
    pieces = {bytes(LOWER[np.frombuffer(sp.id_to_piece(i).replace(MARK, " ").encode(), np.uint8)]) for i in plain}
    return sorted(p for p in pieces if 1 < len(p) <= LONGEST_PIECE)


class Pieces:
    """Finds vocabulary pieces in a block by hash. Ids below 256 are single bytes."""

    def __init__(self, pieces: list[bytes]):
        joined = next(iter(blocks([""])))
        hashes = np.array([self._hash(p, joined.inverse) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids, self.size = hashes[order], order + 256, len(pieces) + 256

    @staticmethod
    def _hash(piece: bytes, inverse: np.ndarray) -> int:
        base = pow(int(inverse[1]), -1, 1 << 64)
        return sum(int(BYTE_VALUES[c]) * pow(base, i, 1 << 64) for i, c in enumerate(piece)) % (1 << 64)

    def find(self, block: Block, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the byte ranges are pieces, and their ids."""
        h = block.hashes(start, end)
        at = np.searchsorted(self.hashes, h).clip(max=len(self.hashes) - 1)
        found = np.flatnonzero(self.hashes[at] == h)
        return found, self.ids[at[found]]


def _lattice(pieces: Pieces, block: Block, start: np.ndarray, length: int) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
    """For each end position, the (begin, words, pieces) that reach it, over words of equal length."""
    everyone = np.arange(len(start))
    edges = []
    for j in range(1, length + 1):
        single = (j - 1, everyone, block.data[start + j - 1].astype(int))
        edges.append([single, *((i, *pieces.find(block, start + i, start + j)) for i in range(max(0, j - LONGEST_PIECE), j - 1))])
    return edges


def _forward(edges: list, probability: np.ndarray, n: int) -> np.ndarray:
    """Summed probability of all segmentations up to each position: positions x words x languages."""
    total = np.zeros((len(edges) + 1, n, probability.shape[1]))
    total[0] = 1
    for j, reached in enumerate(edges, 1):
        for i, who, piece in reached:
            total[j, who] += total[i, who] * probability[piece]
    return total


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[bytes]
    probability: np.ndarray  # of a piece in each language


class Scorer:
    """Log-likelihoods of words per language, kept for words met again."""

    def __init__(self, model: LanguageModel):
        self.pieces, self.probability = Pieces(model.pieces), model.probability
        self.hashes, self.scores = np.zeros(0, np.uint64), np.zeros((0, len(model.languages)))

    def _new(self, block: Block, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(start), self.probability.shape[1]))
        for length in np.unique(end - start):
            group = np.flatnonzero(end - start == length)
            edges = _lattice(self.pieces, block, start[group], int(length))
            scores[group] = np.log(_forward(edges, self.probability, len(group))[-1])
        return scores

    def texts(self, texts: pd.Series) -> np.ndarray:
        total = np.zeros((len(texts), self.probability.shape[1]))
        for block in blocks(texts):
            number, start, end = word_parts(block)
            if not len(start):
                continue
            h = mixed(block.hashes(start, end))
            distinct, first, which = np.unique(h, return_index=True, return_inverse=True)
            at = np.searchsorted(self.hashes, distinct)
            known = np.zeros(len(distinct), bool)
            inside = at < len(self.hashes)
            known[inside] = self.hashes[at[inside]] == distinct[inside]
            scores = np.empty((len(distinct), total.shape[1]))
            scores[known] = self.scores[at[known]]
            new = first[~known]
            scores[~known] = self._new(block, start[new], end[new])
            if len(self.hashes) + len(new) <= KNOWN_WORDS:
                self.hashes = np.insert(self.hashes, at[~known], distinct[~known])
                self.scores = np.insert(self.scores, at[~known], scores[~known], axis=0)
            for k in range(total.shape[1]):
                total[:, k] += np.bincount(number, scores[which, k], len(texts))
        return total


def word_parts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, begin and end of each word with the space before it, long words cut into parts."""
    start, end = block.start - 1, block.end
    parts = -(-(end - start) // LONGEST_WORD)
    which = np.repeat(np.arange(len(start)), parts)
    begin = start[which] + LONGEST_WORD * (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts))
    return block.text[which], begin, np.minimum(begin + LONGEST_WORD, end[which])


def fit_languages(labelled: DataFrame, pieces: list[bytes], text: str = "text", lang: str = "lang", steps: int = 4) -> LanguageModel:
    """Learn piece probabilities from the frequent words of each language.

    ``labelled`` is a sample of whole texts; words are counted on the cluster and
    at most ``FIT_WORDS`` of each language come to the driver. Rows without a
    language or a text are left out.
    """
    counts = (
        labelled.where(F.col(lang).isNotNull())
        .select(F.col(lang).alias("lang"), F.explode(words(F.col(text))).alias("word"))
        .groupBy("lang", "word").count()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= FIT_WORDS).toPandas()
    languages = sorted(top["lang"].unique())
    finder = Pieces(pieces)
    probability = np.full((finder.size, max(1, len(languages))), 1.0 / finder.size)
    if not languages:
        return LanguageModel([UNKNOWN], pieces, probability)
    column = top["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    lattices = []
    for block in blocks(top.word):
        number, start, end = word_parts(block)
        weight = np.zeros((len(start), len(languages)))
        weight[np.arange(len(start)), column[number]] = top["count"].to_numpy()[number]
        for length in np.unique(end - start):
            group = np.flatnonzero(end - start == length)
            lattices.append((_lattice(finder, block, start[group], int(length)), weight[group]))
    for _ in range(steps):
        expected = np.full_like(probability, 0.02)
        for edges, weight in lattices:
            forward = _forward(edges, probability, len(weight))
            backward = np.zeros_like(forward)
            backward[-1] = weight / forward[-1]
            for j in range(len(edges), 0, -1):
                for i, who, piece in edges[j - 1]:
                    share = backward[j, who] * probability[piece]
                    backward[i, who] += share
                    for k in range(len(languages)):
                        expected[:, k] += np.bincount(piece, share[:, k] * forward[i, who, k], finder.size)
        probability = np.maximum(expected / expected.sum(axis=0), LEAST_PROBABILITY)
    return LanguageModel(languages, pieces, probability)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct ``into`` of ``lang_pred`` and ``score``, its share of the likelihood, for each whole text.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    bound_batches(docs)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for texts in batches:
            total = scorer.texts(texts)
            best = total.argmax(axis=1) if len(texts) else np.zeros(0, int)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1)
            letters = np.array([any(map(str.isalpha, t)) for t in texts], bool)
            yield pd.DataFrame(
                {"lang_pred": np.where(letters, np.array(model.languages, object)[best], UNKNOWN), "score": np.where(letters, share, 0.0)}
            )
        del scorer
        return_memory()

    return docs.withColumn(into, predict(F.coalesce(F.col(text), F.lit(""))))


def fitted_model(docs: DataFrame, folder: str | None = None) -> LanguageModel:
    """A model learned from the labelled rows of ``docs``: about ``FIT_TEXTS`` of each language, chosen by a hash of their id.

    A language with fewer texts is learned from all of them, however large the table.
    """
    known = docs.where("lang is not null and text is not null")
    share = F.least(F.lit(1.0), FIT_TEXTS / F.count(F.lit(1)))
    shares = known.groupBy("lang").agg((share * 1_000_000).cast("long").alias("share_"))  # one row per language
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share_")
    sample = known.join(F.broadcast(shares), "lang").where(drawn)
    return fit_languages(sample, vocabulary(read_model(folder)))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold_of("doc_id", 4) == 2
    predicted = predict_languages(docs.select("doc_id", "text"), fitted_model(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "language.*")
