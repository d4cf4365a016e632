"""Packed sequences hold every id once, keep all limits and waste little."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.packing import pack
from shoplens.llm.word_tokens import WordTokens
from tests.llm.rows import documents, odd_texts, words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, expected, tokens, segments, loss):
    docs, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(expected[r.doc_id])
        docs.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.loss_tokens))
    assert {k: [i for _, own in sorted(v) for i in own] for k, v in docs.items()} == expected
    padding = 0
    for own in sequences.values():
        own.sort()
        size = sum(x[1] for x in own)
        assert [x[0] for x in own] == [sum(x[1] for x in own[:i]) for i in range(len(own))]
        assert size <= tokens and len(own) <= segments and sum(x[2] for x in own) <= loss
        padding += 0 if size & (size - 1) == 0 else tokens - size
    return padding


def test_words_of_white_space_alone_have_no_ids():
    tokenizer, tokens = Tokenizer.from_file(VOCABULARY), WordTokens(VOCABULARY)
    texts = ["\u00a0", "\u00a0 hello world", "\u0085 \u00a0", "a \u00a0 b\u00a0c", "\u3000", ""]
    for some in [*[[t] for t in texts], texts]:
        ids, sizes = tokens.texts(pa.array([t.encode() for t in some]))
        expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in some]
        assert sizes.tolist() == [len(e) for e in expected]
        assert ids.tolist() == sum(expected, [])


def test_every_id_once_without_padding(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = odd_texts() + [words(i, i % 300) for i in range(300)]
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    docs = documents(spark, texts).withColumn("offset", F.lit("clash")).repartition(3)
    assert check(pack(docs, WordTokens(VOCABULARY), tokens=512).collect(), expected, 512, 1024, 512) == 0
    assert pack(docs.where("false"), WordTokens(VOCABULARY)).count() == 0


def test_keeps_the_limits_on_segments_and_loss(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = [words(i, 5 + i * 7 % 60) for i in range(200)]
    expected = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    docs = documents(spark, texts).withColumn("asked", (F.col("doc_id") % 3) * 20)
    rows = pack(docs, WordTokens(VOCABULARY), tokens=256, segments=5, loss=150, prompt="asked").collect()
    check(rows, expected, 256, 5, 150)
