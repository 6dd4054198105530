"""Token ids of whole texts, with a memory for words seen before.

The tokenizers library defines the ids. It encodes whatever isn't a plain short word;
those words, nearly all of a text, come from tiktoken with the same vocabulary, which gives
the same ids several times faster.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k"
REMEMBERED = 300_000
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class UnevenSpaces(Exception):
    """A space stands beside other white space, where splitting at every space would change the ids."""


class WordIds(dict):
    """Ids of words that follow a single space, as bytes of 32-bit integers."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(f"{vocabulary}.json")
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        with open(f"{vocabulary}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.plain = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise UnevenSpaces
        if len(word) > 64 or " " in word or "<|" in word:
            return self.whole(" " + word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = array("I", self.plain(" " + word)).tobytes()
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text.

        The split never joins a word to what precedes its space, so words can be
        encoded one by one, except around runs of white space.
        """
        try:
            return self._joined(text.split(" "))
        except UnevenSpaces:
            return self._joined(_BETWEEN_WORDS.split(text))

    def _joined(self, words: list[str]) -> np.ndarray:
        first = self.whole(words[0])
        return np.frombuffer(first + b"".join(map(self.__getitem__, words[1:])), np.uint32)


@lru_cache(maxsize=2)
def word_ids(vocabulary: str | None = None) -> WordIds:
    """The encoder of this process, from the files ``vocabulary`` + ``.json`` and ``.tiktoken``.

    By default they are in the folder that the environment variable TOKENIZER_DIR names.
    """
    return WordIds(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
