"""Public tokenizers on executors: the definition travels with the task, not as a local file."""

from __future__ import annotations

import functools
import json
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

REMEMBERED_WORDS = 500_000


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def load(definition: str) -> Tokenizer:
    """The tokenizer without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTokens(dict):
    """Token counts of words, each encoded when first met.

    Emptied when it holds ``REMEMBERED_WORDS`` words, so its memory stays bounded.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = load(definition)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = len(self.tokenizer.encode(word.decode(), add_special_tokens=False))
        return count


@functools.lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies spell a printable byte as itself and the n-th other byte as the letter 256 + n."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Text to token ids, as the tokenizers library gives them without added special tokens.

    A byte-level vocabulary whose ids follow its merges is run by tiktoken, which gives the same ids five
    times as fast; any other is run by the tokenizers library.
    """
    told = json.loads(definition)
    vocab, merges = told["model"].get("vocab", {}), told["model"].get("merges", [])
    pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
    split = told.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if plain and not told.get("normalizer") and all(vocab.get(a + b) == 256 + n for n, (a, b) in enumerate(pairs)):
        letters = _byte_of_letter()
        special = {t["content"]: t["id"] for t in told["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): n for t, n in vocab.items() if t not in special}
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        fast = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: fast.encode_to_numpy(text, allowed_special="all")
    tokenizer = load(definition)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
