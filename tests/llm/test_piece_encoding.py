import os

import pytest
import sentencepiece

from churnlens.llm.piece_encoding import MODEL_FILE, encode_documents, read_model

TEXTS = [
    "plain words here",
    "  two  runs   of spaces ",
    "",
    None,
    " ",
    "tab\tand\nlines\r\n here",
    "▁a marker ▁ in the text",
    "<s> looks special </s> <0x41>",
    "unseen 漢字 🙂 and \x00 bytes",
    "nospaces" * 5000,
    "word " * 30000,
    "plain words here",
]


def test_ids_and_text_equal_the_library(spark):
    rows = [(i, t, "a clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    got = {r.doc_id: r.pieces for r in encode_documents(docs, read_model()).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    for i, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_bos=True, add_eos=True)
        assert bytes(got[i].ids) == b"".join(x.to_bytes(4, "little") for x in ids), repr(t)[:40]
        assert got[i].decoded == library.decode(ids)


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "text string"), read_model()).count() == 0


def test_broken_model_is_an_error():
    from churnlens.llm.piece_encoding import ChunkEncoder

    with pytest.raises(Exception):
        ChunkEncoder(b"not a model")
