"""Compile tiktoken split patterns for the `regex` module, using tiktoken's Unicode classes.

The two libraries support different Unicode versions. A letter recognized by only one of them would
change how a text is split, and therefore its tokens. Each Unicode class in the pattern is corrected
by probing tiktoken once for the characters it matches.
"""

import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import regex
import tiktoken

_UNICODE_CLASS = re.compile(r"\\p\{\w+\}")
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class SplitPattern:
    """A split pattern and its slower corrected form, needed only for texts matching `suspect`."""

    plain: "regex.Pattern"
    corrected: "regex.Pattern"
    suspect: re.Pattern

    def for_text(self, text: str) -> "regex.Pattern":
        """Return the fastest pattern that splits `text` the same way as tiktoken."""
        return (
            self.corrected
            if not text.isascii() and self.suspect.search(text)
            else self.plain
        )

    def pieces(self, text: str) -> list[str]:
        return self.for_text(text).findall(text)


def compile_split_pattern(pattern: str) -> SplitPattern:
    """Compile a pattern on the driver, so executors only need `regex`."""
    corrected = regex.compile(
        _UNICODE_CLASS.sub(_correct_unicode_class, pattern), regex.VERSION1
    )
    mismatches = set().union(
        *map(_mismatched_code_points, _UNICODE_CLASS.findall(pattern))
    )
    # Use a single range for all supplementary planes so the search remains a table lookup.
    bmp_ranges = _format_code_point_ranges(
        code for code in mismatches if code <= 0xFFFF
    )
    mismatch_pattern = re.compile(rf"[{bmp_ranges}\U00010000-\U0010ffff]")
    return SplitPattern(regex.compile(pattern), corrected, mismatch_pattern)


@cache
def _mismatched_code_points(unicode_class: str) -> frozenset[int]:
    """Return the code points that only one of the two libraries includes in `unicode_class`."""
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if code not in _SURROGATES
    )
    # With one token per byte, the token IDs are the UTF-8 bytes of the matched text.
    ranks = {bytes([value]): value for value in range(256)}
    pattern = f"{unicode_class}+"
    probe = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    tiktoken_chars = bytes(probe.encode_ordinary(all_chars)).decode()
    return frozenset(
        map(ord, set(tiktoken_chars) ^ set("".join(regex.findall(pattern, all_chars))))
    )


def _correct_unicode_class(unicode_class: re.Match) -> str:
    mismatches = _format_code_point_ranges(_mismatched_code_points(unicode_class[0]))
    return f"[{unicode_class[0]}~~[{mismatches}]]" if mismatches else unicode_class[0]


def _format_code_point_ranges(code_points: Iterable[int]) -> str:
    runs = (
        list(run)
        for _, run in groupby(enumerate(sorted(code_points)), lambda x: x[1] - x[0])
    )
    return "".join(rf"\U{run[0][1]:08x}-\U{run[-1][1]:08x}" for run in runs)
