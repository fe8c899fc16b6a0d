"""Byte-level BPE tokenization through tables of encoded words.

Byte-level BPE first cuts a text into pre-tokens (a word with its leading
space, a run of digits, punctuation or white space) and encodes each by itself.
So a stretch from one space up to the next can be encoded alone, as long as the
space has no other white space beside it. Such stretches repeat a lot: encoding
each distinct one once per worker and looking up the rest is several times
faster than encoding whole texts. Texts with wider gaps are encoded whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

CACHED_WORDS = 1 << 20
CACHED_CHARS = 64
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WideGap(Exception):
    """A space stands beside other white space."""


def byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write a byte as its Latin-1 character if that is
    visible, and as a character from U+0100 on, in byte order, otherwise."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _rank_encoder(model: dict, added: set[str]) -> Callable[[str], list[int]] | None:
    """A faster encoder over the same vocabulary. It needs ids in merge order
    and the usual byte-level split; None if the file has anything else."""
    vocab = {k: v for k, v in model["model"]["vocab"].items() if k not in added}
    merged = [vocab.get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["model"]["merges"]]
    split = model["pre_tokenizer"] or {}
    if merged != list(range(256, len(vocab))) or model["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        return None
    symbol = byte_of_symbol()
    ranks = {bytes(symbol[c] for c in token): i for token, i in vocab.items()}
    return tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Encoder:
    """Encodes texts as ``tokenizer_json`` does, without begin, end or padding.

    Strings of added special tokens inside a text become those tokens, as the
    tokenizer does by default, or stay plain text without ``specials``."""

    def __init__(self, tokenizer_json: str, specials: bool = True) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        self._plain = _rank_encoder(json.loads(tokenizer_json), self._added)
        if not specials:
            self._tokenizer.encode_special_tokens = True
            self._added = set()

    def vocabulary(self) -> list[str]:
        """Tokens as the file writes them, by id."""
        return [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]

    def ids(self, text: str) -> list[int]:
        if self._plain is None or any(t in text for t in self._added):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        return self._plain(text)

    def words(self, text: str) -> list[str] | None:
        """The text cut at its spaces, or None where it must be encoded whole."""
        if self._plain is None or any(t in text for t in self._added):
            return None
        return text.split(" ")


class WordTable(dict):
    """What ``value`` makes of the ids of each word with its leading space.

    Starts with ``known`` words; misses are encoded once and kept until the
    table is full."""

    def __init__(self, encoder: Encoder, value: Callable[[list[int]], object], known: dict[str, object] | None = None) -> None:
        super().__init__(known or {})
        self.encoder, self.value = encoder, value

    def __missing__(self, word: str) -> object:
        if not word or word[0].isspace() or word[-1].isspace():
            raise WideGap
        out = self.value(self.encoder.ids(" " + word))
        if len(word) <= CACHED_CHARS and len(self) < CACHED_WORDS:
            self[word] = out
        return out

    def parts(self, text: str) -> list[object]:
        """Values that together cover the text."""
        words = self.encoder.words(text)
        if words and not words[0][-1:].isspace():
            try:
                rest = list(map(self.__getitem__, words[1:]))
                return [self.value(self.encoder.ids(words[0])), *rest]
            except WideGap:
                pass
        return [self.value(self.encoder.ids(text))]


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def worker_encoder(tokenizer_json: str) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    return Encoder(tokenizer_json)


@lru_cache(maxsize=2)
def worker_ids(tokenizer_json: str) -> WordTable:
    """One table of ids per Python worker, kept between tasks."""
    return WordTable(worker_encoder(tokenizer_json), id_bytes)


def read_tokenizer(path: str) -> str:
    """A tokenizer's JSON text, read on the driver and sent to the tasks, since
    executors may not have the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
