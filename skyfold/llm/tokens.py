"""Token ids of text fragments that come up again and again."""

from __future__ import annotations

import os
from functools import lru_cache
from struct import pack

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Fragments whose ids a Python worker remembers; about 200 bytes each.
REMEMBERED = 500_000


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}


LETTERS = {byte: letter for letter, byte in byte_alphabet().items()}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The JSON text of the tokenizer ``name`` in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def shared_tokenizer(spark: SparkSession, json_text: str) -> Broadcast:
    """A tokenizer's JSON text (a few megabytes) for the executors, which need no file of their own."""
    return spark.sparkContext.broadcast(json_text)


class FragmentIds(dict):
    """The ids of fragments as the bytes of 32-bit numbers; each new fragment is encoded by the tokenizers library.

    When ``REMEMBERED`` fragments are known, all are forgotten and it begins anew.
    """

    def __init__(self, json_text: str):
        self.tokenizer = Tokenizer.from_str(json_text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, fragment: bytes) -> bytes:
        return self.remember(fragment, self.tokenizer.encode(fragment.decode(), add_special_tokens=False).ids)

    def remember(self, fragment: bytes, ids: list[int]) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[fragment] = found = pack(f"<{len(ids)}I", *ids)
        return found


class WordIds(FragmentIds):
    """The ids of words, for tokenizers that lower-case a text, drop its white space and keep runs of letters apart from other signs.

    A sign after a word is looked up by itself, and a new word of Latin letters
    goes straight to the tokenizer's BPE model, which is what it would come to.
    """

    def of(self, text: bytes) -> bytes:
        """The ids of a whole text; only special tokens depend on case."""
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))

    def __missing__(self, word: bytes) -> bytes:
        if word[-1] in b".,:;!?" and word[-2:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        letters = word.decode().lower()
        if letters.isalpha() and max(letters) < "\u0250":
            return self.remember(word, [token.id for token in self.tokenizer.model.tokenize(letters.encode().decode("latin-1").translate(LETTERS))])
        return super().__missing__(word)


@lru_cache(1)
def fragment_ids(json_text: str, kind: type[FragmentIds] = FragmentIds) -> FragmentIds:
    """The worker's fragment ids, kept from task to task."""
    return kind(json_text)
