"""Corpus-wide encoding against the tokenizer library, and back to the same bytes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplens.llm.byte_bpe import Ranks, cut, decode, encode
from tests.llm.rows import documents, odd_texts


def test_equals_library_and_decodes_to_the_text(spark):
    ranks = Ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = odd_texts() + ["a  b   c \n\n d", "  lead", "trail  ", "it's  we'll x  y", " a \x1c b　", "nul \0 in \0\0 it", "\0 \0 ", " \0 ", "x\n y\n  z 12 3.5%"]
    docs = documents(spark, texts).withColumn("ids", F.lit("clash")).withColumn("block", F.lit(1))
    got = {r.doc_id: r for r in decode(encode(docs, ranks, block_bytes=5000, buckets=5), ranks).collect()}
    assert {i: r.ids for i, r in got.items()} == {i: ranks.encode(t or "") for i, t in enumerate(texts)}
    assert {i: bytes(r.decoded) for i, r in got.items()} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert encode(docs.where("false"), ranks).count() == 0


def test_pieces_join_to_the_text():
    for text in filter(None, odd_texts()):
        assert "".join(cut(text)) == text
