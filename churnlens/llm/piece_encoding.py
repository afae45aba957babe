"""SentencePiece encoding and decoding through a table of distinct chunks.

In a vocabulary whose pieces hold a whitespace marker only at their start, no
merge can join the end of one word to the marker of the next. A text therefore
splits into marked words (a run of spaces and the word behind it) that encode
independently. Each task segments every distinct marked word once, keeps the
result in a table of bounded size, and joins the ids back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.store import bound_batches, read_table
from churnlens.llm.word_hashes import small_batches

MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
TABLE_WORDS = 150_000  # distinct words kept by a task before it starts a new table
BATCH_CHARS = 2_000_000  # characters of text encoded before their ids are handed on
SPLIT_CHARS = 1_000_000  # characters of text split into words at a time
MODEL_FILE = "piece_bpe_32k.model"


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, one marked word at a time."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            raise ValueError("pieces of this model cross whitespace markers, so words do not encode independently")
        if self.model.encode("a  b ") != [*self.model.encode("a"), *self.model.encode(" b"), self.model.piece_to_id(MARK)]:
            raise ValueError("this model rewrites white space, so words do not encode independently")
        special = (self.model.bos_id(), self.model.eos_id(), self.model.piece_to_id(MARK))
        self.begin, self.end, self.lone_mark = (pack("<I", i) for i in special)
        self.table: dict[str, bytes] = {}

    def _segment(self, chunks: list[str]) -> dict[str, bytes]:
        # The model puts one marker before any text that is not empty.
        ids = self.model.encode([c[1:] for c in chunks], num_threads=1)
        return {c: pack(f"<{len(i)}I", *i) if len(c) > 1 else self.lone_mark for c, i in zip(chunks, ids)}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        texts, coded, at = list(texts), [], 0
        while at < len(texts):
            split, size = [], 0
            while at < len(texts) and size < SPLIT_CHARS:
                split.append(MARKED_WORD.findall(" " + texts[at].replace(MARK, " ")) if texts[at] else [])
                size += len(texts[at])
                at += 1
            new = list({c for chunks in split for c in chunks}.difference(self.table))
            if len(self.table) + len(new) > TABLE_WORDS:
                self.table, new = {}, list({c for chunks in split for c in chunks})
            self.table |= self._segment(new)
            ids_of = self.table.__getitem__
            coded += [b"".join([self.begin, *map(ids_of, chunks), self.end]) for chunks in split]
        return coded

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


def encode_documents(docs: DataFrame, model: bytes, text: str = "text", into: str = "pieces") -> DataFrame:
    """Add a struct column ``into`` with the ids of each whole text and the text they decode to.

    ``ids`` is binary: little-endian unsigned 32-bit ids with begin and end id.
    A null text counts as empty and gives the begin and end id alone. A column
    already called ``into`` is replaced; all other columns and rows stay.
    """
    bound_batches(docs)

    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = ChunkEncoder(model)
        for b in small_batches((t.to_frame("text") for t in batches), BATCH_CHARS):
            ids = encoder.encode(b.text)
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    return docs.withColumn(into, encode(F.coalesce(F.col(text), F.lit(""))))


def read_model(folder: str | None = None) -> bytes:
    """The model file's bytes, from ``folder`` or the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def piece_encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, read_model()).select(
        "doc_id",
        (F.length("pieces.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("pieces.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
