"""Token ids of texts under a lower-casing BPE vocabulary that marks word ends.

The vocabulary is a ``tokenizers`` file.  White space never enters a token, so
a text's ids are those of its words in a row, and each distinct word of a batch
is encoded once.  Words of plain Latin letters, digits and signs go through
``tiktoken``, which merges the same vocabulary several times faster; a NUL
stands for the mark of a word's end there.  All others go to the tokenizer.
"""

from __future__ import annotations

import json
import re
import zlib
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from shoplens.llm.text import gathered, word_codes

_PLAIN = re.compile("[\x01-ɏ]+").fullmatch
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
_WORD_END = "</w>"


def _byte_letters() -> dict[str, int]:
    """The printable letter that vocabularies write for each byte: itself, or else the next free one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokens:
    """A vocabulary file, ready to encode; it travels to tasks as the file's bytes."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.file = zlib.compress(file.read())

    def __getstate__(self) -> dict[str, bytes]:
        return {"file": self.file}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        found = Tokenizer.from_str(zlib.decompress(self.file).decode())
        found.encode_special_tokens = True
        return found

    @cached_property
    def merges(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The same vocabulary for ``tiktoken``, and whether each id ends a word's part."""
        letters = _byte_letters()
        vocabulary = json.loads(zlib.decompress(self.file))
        special = {t["content"] for t in vocabulary["added_tokens"]}
        ranks = {}
        for token, rank in vocabulary["model"]["vocab"].items():
            if token not in special:
                ends = token.endswith(_WORD_END)
                ranks[bytes(letters[c] for c in token.removesuffix(_WORD_END)) + b"\0" * ends] = rank
        last = np.zeros(max(ranks.values()) + 1, bool)
        last[[rank for token, rank in ranks.items() if token[-1:] == b"\0" and len(token) > 1]] = True
        return tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}), last

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids by word) of words."""
        encoding, last = self.merges
        plain, parts, counts, others = [], [], [], {}
        for i, word in enumerate(words):
            if _PLAIN(word):
                low = word.lower()
                if low.isalpha():
                    own = [low]
                elif low[-1] in ".,!?" and low[:-1].isalpha():
                    own = [low[:-1], low[-1]]
                else:
                    own = _PARTS(low)
                if own:  # a lone no-break space has no parts
                    parts += own
                    counts.append(len(own))
                    plain.append(i)
            elif word:
                others[i] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32)
        ids = encoding.encode_to_numpy("\0".join([*parts, ""]), disallowed_special=())
        stops = (np.flatnonzero(last[ids]) + 1)[np.cumsum(counts, dtype=np.int64) - 1] if plain else np.zeros(0, np.int64)
        sizes = np.zeros(len(words), np.int64)
        starts = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(stops, prepend=0)
        starts[plain] = stops - sizes[plain]
        for i, own in others.items():
            starts[i], sizes[i] = len(ids), len(own)
            ids = np.concatenate([ids, own])
        return gathered(ids, starts, sizes), sizes

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids by text) of whole texts, given as UTF-8 bytes."""
        doc, places, known = word_codes(texts, lower=True)
        if not len(places):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        ids, sizes = self.words(known.to_pylist())
        n = sizes[places]
        return gathered(ids, (sizes.cumsum() - sizes)[places], n), np.bincount(doc, n, len(texts)).astype(np.int64)
