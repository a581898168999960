"""Token ids of whole texts, by a public tokenizer file, with a word cache.

The word-level BPE used here lower-cases, drops white space and never merges
across it, so a text's ids are the ids of its words one after another. A corpus
repeats its words, so each Python worker keeps the ids of words it has met and
encodes only new ones. A full cache is emptied; that costs time, never ids.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

CACHED_WORDS = 400_000
# Letters of a to z and the accented Latin-1 letters, then ascii punctuation other
# than the apostrophe. The tokenizer splits such a word into these two parts.
PLAIN_WORD = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]*)")
WORD_END = "</w>"
# Byte-level vocabularies write each byte as one printable character: itself where
# it is printable in Latin-1, else the next character from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_BYTES = {chr(b): b for b in PRINTABLE} | {
    chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


def merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The vocabulary as byte strings, a word's end written as a space.

    Ids follow the order of merges, so they serve as merge ranks.
    """
    ranks = {}
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        core = token.removesuffix(WORD_END)
        if all(c in CHAR_BYTES for c in core):
            ranks[bytes(CHAR_BYTES[c] for c in core) + b" " * (core != token)] = i
    return ranks


class WordIds(dict):
    """Word (UTF-8 bytes without white space) -> its ids as little-endian uint32 bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", special_tokens={},
                                        mergeable_ranks=merge_ranks(self.tokenizer))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        plain = PLAIN_WORD.fullmatch(word)
        if plain:
            letters, rest = plain.groups()
            ids = self.merges.encode_ordinary(f"{letters.decode()} {rest.decode()} " if rest else letters.decode() + " ")
        else:
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        found = self[word] = array("I", ids).tobytes()
        return found

    def text(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian uint32 bytes; a null text has none."""
        text = text or ""
        if "<|" not in text:  # else lower case could spell out a special token
            try:
                text.encode("latin-1")
                text = text.lower()  # fewer words to keep; exact for these letters
            except UnicodeEncodeError:
                pass
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """This process's cache for one tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(path)


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
