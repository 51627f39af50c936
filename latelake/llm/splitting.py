"""Cutting texts into the pre-tokens that byte-pair encoding works on.

Most texts hold only characters of the Latin script, for which Python's own
``re`` with written-out classes is about twice as fast as ``regex`` with
Unicode properties. Characters that are newer than this Python's Unicode
tables may be classed differently by a tokenizer; texts with any of them go
to the tokenizer's own splitter.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import regex

_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Letters, numbers and white space below U+0250.
_LATIN = ("A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0")
_UNICODE = (r"\p{L}", r"\p{N}", r"\s")
_BEYOND_LATIN = re.compile("[^\x00-ɏ]")


def spaced(letter: str, number: str, space: str) -> str:
    """Words with the blank before them; runs of white space."""
    return (rf"{_CONTRACTIONS}| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            rf"|[{space}]+(?![^{space}])|[{space}]+")


def bare(letter: str, number: str, space: str) -> str:
    """Words, single digits and runs of signs; no white space."""
    return rf"{_CONTRACTIONS}|[{letter}]+|[{number}]|[^{space}{letter}{number}]+"


def splitter(rule: Callable[[str, str, str], str], fallback: Callable[[str], list[str]]) -> Callable[[str], list[str]]:
    """A function that cuts a text by ``rule``; ``fallback`` takes texts with unknown characters."""
    latin, general = re.compile(rule(*_LATIN)), regex.compile(rule(*_UNICODE))

    def split(text: str) -> list[str]:
        if not _BEYOND_LATIN.search(text):
            return latin.findall(text)
        if any(unicodedata.category(c) == "Cn" for c in set(text)):
            return fallback(text)
        return general.findall(text)

    return split
