"""Log-likelihoods of whole documents under a gated recurrent language model.

Tokens are words, and one end token per document. All training tokens are
counted on the cluster; the counts give the unigram baseline and the model's
word classes. The model predicts a class (words that share an ending), then the
word: frequent words have a symbol of their own, the others share one per class
and divide it by their counts. A word never seen in training has the
probability of one further, unseen word of its class.

Training runs in parallel on all training documents, with a number of trainers
that grows with the table. Each trainer passes over its own texts, and the
weights are averaged on the cluster between passes. Counts of rare words never leave the cluster: only words
frequent enough for a table of fixed size travel with the tasks, and documents
meet the counts of the others in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.recurrent_network import LANES, Network, score_texts, start_network, train
from churnlens.llm.store import bound_batches, fold_of, read_table, written
from churnlens.llm.word_hashes import blocks, small_batches

CLASSES = 64
SYMBOLS = 1024  # words that the network predicts one by one
COUNTED = 200_000  # most frequent words whose counts travel with the tasks
HEAD_BITS = 20  # of a hash, by which it is looked up
END = np.uint64(1)  # hash of the end token
TRAINERS = 6  # at least
TRAINER_TOKENS = 4_000_000  # a further trainer joins for each so many tokens
PARTS = 64  # pieces that the weights are averaged in, so that no task holds those of all trainers
PASSES = 2
TRAINER_STEPS = 150_000  # tokens below which a trainer repeats its texts
BATCH_CHARS = 12_000_000  # characters of text a task works on at a time
LONGEST_STREAM = 2_000_000  # tokens a trainer holds at a time


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class and text number of every token; the end token is the last of its text."""
    # The class is taken modulo CLASSES, which divides 256, so bytes may overflow.
    parts = [(b.text, b.words(), (b.data[b.end - 1] * np.uint8(37) + b.data[b.end - 2]) % np.uint8(CLASSES)) for b in blocks(texts)]
    number, words, kinds = (np.concatenate([*(p[k] for p in parts), np.zeros(0, kind)]) for k, kind in enumerate((int, np.uint64, np.uint8)))
    at = np.arange(len(number)) + number  # each earlier text has an end token too
    hashes, classes = np.full(len(number) + len(texts), END), np.zeros(len(number) + len(texts), np.uint8)
    hashes[at], classes[at] = words, kinds
    return hashes, classes, np.repeat(np.arange(len(texts)), np.bincount(number, minlength=len(texts)) + 1)


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``token`` (a hash), ``class`` and count ``n`` of every distinct token of all texts."""
    bound_batches(docs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in small_batches(batches, BATCH_CHARS):
            hashes, classes, _ = _tokens(b.text)
            token, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pd.DataFrame({"token": token.view(np.int64), "class": classes[first], "n": n})

    counted = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(count, "token long, class int, n long")
    return counted.groupBy("token").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of frequent words, symbols of the most frequent ones, and totals of the rest per class."""

    tokens: np.ndarray  # sorted hashes
    counts: np.ndarray
    symbols: np.ndarray  # or -1: the class's shared symbol
    first: np.ndarray  # each class's first symbol, which stands for the rest of the class
    weights: np.ndarray  # of the symbols, by count
    rest: np.ndarray  # per class: counts plus one of all words without a symbol, plus one
    total: int
    distinct: int

    @property
    def end(self) -> int:
        return int(self.symbols[np.searchsorted(self.tokens, END)])

    @cached_property
    def heads(self) -> np.ndarray:
        """Where the tokens with each value of the first ``HEAD_BITS`` bits begin."""
        return np.searchsorted(self.tokens, np.arange(1 << HEAD_BITS, dtype=np.uint64) << np.uint64(64 - HEAD_BITS))

    def look_up(self, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols, and counts where they are in the table (else -1)."""
        last = len(self.tokens) - 1
        at = np.minimum(self.heads.take(hashes >> np.uint64(64 - HEAD_BITS)), last)
        ahead = np.flatnonzero(self.tokens.take(at) < hashes)
        while len(ahead):  # few tokens share their first bits
            at[ahead] += 1
            ahead = ahead[at[ahead] <= last]
            ahead = ahead[self.tokens[at[ahead]] < hashes[ahead]]
        at = np.minimum(at, last)
        held = self.tokens.take(at) == hashes
        symbols = np.where(held, self.symbols.take(at), -1)
        return np.where(symbols < 0, self.first.take(classes), symbols), np.where(held, self.counts.take(at), -1)


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Read the totals and the most frequent words, fewer than ``COUNTED``; the end token always has a symbol."""
    size = F.floor(16 * F.log2("n"))
    sizes = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).toPandas()
    fitting = sizes[sizes["count"].cumsum() < COUNTED]["size"]
    top = counts.where((size >= int(fitting.min() if len(fitting) else 2**20)) | (F.col("token") == int(END))).toPandas()
    if int(END) not in set(top.token):  # no training document
        top = pd.DataFrame({"token": [int(END)], "class": [0], "n": [0]})
    top = top.assign(other=top.token != int(END)).sort_values(["other", "n", "token"], ascending=[True, False, True], ignore_index=True)
    sums = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas().set_index("class")
    own = top.head(SYMBOLS)
    in_class = np.bincount(own["class"], minlength=CLASSES)
    first = np.concatenate([[0], np.cumsum(in_class + 1)])
    symbols = np.full(len(top), -1)
    order = np.argsort(own["class"].to_numpy(), kind="stable")
    symbols[order] = np.arange(len(own)) + own["class"].to_numpy()[order] + 1
    of_class = lambda name: sums[name].reindex(range(CLASSES), fill_value=0).to_numpy()
    rest = of_class("n") + of_class("words") - np.bincount(own["class"], own["n"] + 1, CLASSES) + 1
    if sums.empty:
        rest = np.ones(CLASSES)
    weights = np.ones(first[-1])
    weights[first[:-1]] = rest
    weights[symbols[: len(own)]] = own["n"] + 1
    hashes = top.token.to_numpy().view(np.uint64)
    by_hash = np.argsort(hashes)
    return Vocabulary(
        hashes[by_hash], top["n"].to_numpy()[by_hash], symbols[by_hash], first, weights, rest, int(sums["n"].sum()), int(sums["words"].sum())
    )


def trainers_for(tokens: int) -> int:
    return max(TRAINERS, -(-tokens // TRAINER_TOKENS))


def _average(parts: pd.DataFrame) -> pd.DataFrame:
    """One piece of the weights, averaged over the trainers by the tokens they saw."""
    parts = parts.sort_values("trainer")
    mean = sum(s * np.frombuffer(w, np.float32) for s, w in zip(parts.seen / parts.seen.sum(), parts.weights))
    return pd.DataFrame({"part": parts.part.head(1), "weights": [mean.astype(np.float32).tobytes()]})


def fit_network(docs: DataFrame, vocabulary: Vocabulary, doc: str = "doc_id", text: str = "text") -> Network:
    """Train on all ``docs``: ``PASSES`` rounds of parallel trainers whose weights are averaged.

    Texts are split into tokens once; the passes read their symbols, which take two bytes each.
    """
    bound_batches(docs)
    start = start_network(vocabulary.weights, vocabulary.first)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in small_batches(batches, BATCH_CHARS):
            hashes, classes, number = _tokens(b.text)
            symbols = vocabulary.look_up(hashes, classes)[0].astype(np.int16)
            cuts = np.cumsum(np.bincount(number, minlength=len(b)))[:-1]
            yield pd.DataFrame({"key": b.key, "symbols": [x.tobytes() for x in np.split(symbols, cuts)]})

    rows = docs.select(F.col(doc).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = rows.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    encoded = written(keyed.mapInPandas(encode, "key long, symbols binary"), "token-symbols")
    shared = encoded.repartition(trainers_for(vocabulary.total), "key").select("symbols")

    def trainer(weights: np.ndarray):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            net, history, seen = start.from_vector(weights), None, 0

            def learn(stream: np.ndarray) -> None:
                nonlocal history, seen
                for _ in range(max(1, TRAINER_STEPS // max(len(stream), LANES))):
                    history = train(net, stream, vocabulary.end, vocabulary.first, history)
                seen += len(stream)

            held, size = [], 0
            for b in batches:
                for symbols in b.symbols:
                    held.append(symbols)
                    size += len(symbols) // 2
                    if size > LONGEST_STREAM:
                        learn(np.frombuffer(b"".join(held), np.int16).astype(int))
                        held, size = [], 0
            if held:
                learn(np.frombuffer(b"".join(held), np.int16).astype(int))
            if seen:
                parts = np.array_split(np.frombuffer(net.to_bytes(), np.float32), PARTS)
                number = TaskContext.get().partitionId()
                yield pd.DataFrame({"part": range(PARTS), "trainer": number, "seen": seen, "weights": [p.tobytes() for p in parts]})

        return run

    weights = np.concatenate([a.ravel() for a in start.arrays()])
    for _ in range(PASSES):
        trained = shared.mapInPandas(trainer(weights), "part int, trainer int, seen long, weights binary")
        found = trained.groupBy("part").applyInPandas(_average, "part int, weights binary").collect()  # PARTS rows
        if found:
            weights = np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(found, key=lambda r: r.part)])
    return start.from_vector(weights)


def score_documents(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, network: Network, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every whole text, in log10.

    A null text is empty: its only token is the end. Ids may be null or repeated.
    """
    bound_batches(docs)
    size = np.log10(vocabulary.total + vocabulary.distinct + 1)
    rest = np.log10(vocabulary.rest)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for b in small_batches(batches, BATCH_CHARS):
            hashes, classes, number = _tokens(b.text)
            symbols, found = vocabulary.look_up(hashes, classes)
            row += len(b)
            n = np.bincount(number, minlength=len(b))
            cuts = np.cumsum(n)[:-1]
            model = score_texts(network, np.split(symbols, cuts), vocabulary.end, vocabulary.first) / np.log(10)
            known, shared = found >= 0, symbols == vocabulary.first[classes]
            counted = np.where(known, np.log10(np.maximum(found, 0) + 1), 0)
            total = lambda x: np.bincount(number, x, len(b))
            yield pd.DataFrame(
                {
                    "row": np.arange(row - len(b), row),
                    "doc_id": b.doc_id,
                    "n_tokens": n,
                    "n_known": total(known & (found > 0)).astype(int),
                    "base_score": total(counted) - n * size,
                    "score": model + total(np.where(shared, counted - rest[classes], 0)),
                    "rare": [h[~k].view(np.int64) for h, k in zip(np.split(hashes, cuts), np.split(known, cuts))],
                }
            )

    rows = docs.select(F.col(doc).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    scored = written(rows.mapInPandas(score, kind), "language-model-scores")
    # A rare word's count adds the same to both scores, and an unseen word's count of zero adds nothing.
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token")
    added = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    plus = lambda name, extra: (F.col(name) + F.coalesce(F.col(extra), F.lit(0))).alias(name)
    return scored.drop("rare").join(added, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more"), plus("base_score", "gain"), plus("score", "gain")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and model log-probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 7) == 2
    training = docs.where(~held_out)
    counts = written(count_tokens(training), "token-counts")
    vocabulary = build_vocabulary(counts)
    network = fit_network(training, vocabulary)
    scored = score_documents(docs, counts, vocabulary, network)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
