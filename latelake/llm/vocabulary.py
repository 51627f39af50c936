"""Byte-pair vocabularies in the JSON format of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file, in ``folder`` or that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in a vocabulary.

    Printable Latin-1 characters stand for themselves; the others, in order,
    for characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """A parsed vocabulary; ``definition`` is the file's text."""

    definition: str

    @cached_property
    def parsed(self) -> dict:
        return json.loads(self.definition)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's tokenizer, of which only the splitting of texts is used."""
        return Tokenizer.from_str(self.definition)

    @cached_property
    def ids(self) -> dict[str, int]:
        return self.parsed["model"]["vocab"]

    @cached_property
    def merges(self) -> list[tuple[str, str]]:
        """Pairs in the order of their rank."""
        return [tuple(m.split(" ") if isinstance(m, str) else m) for m in self.parsed["model"]["merges"]]

    @cached_property
    def added(self) -> dict[str, int]:
        """Whole strings that stand for one token wherever a text has them."""
        return {t["content"]: t["id"] for t in self.parsed["added_tokens"]}

    @cached_property
    def added_pattern(self) -> re.Pattern:
        longest_first = sorted(self.added, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")" if longest_first else r"((?!))")


_parsed: dict[int, Vocabulary] = {}


def share(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file's text to the executors, which need not have the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def received(shared: Broadcast) -> Vocabulary:
    """The vocabulary of a broadcast, parsed once in each Python process."""
    text = shared.value
    key = hash(text)
    if key not in _parsed:
        _parsed[key] = Vocabulary(text)
    return _parsed[key]
