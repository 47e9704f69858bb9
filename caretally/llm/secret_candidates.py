"""Extract candidate secrets from text with regular expressions.

Three kinds are always treated as secrets: ``assign`` is a value assigned to a name such as password, ``access`` is a
cloud access key ID, and ``hex`` is a long hexadecimal string. Two lower-precision kinds are classified by a model:
``cued`` follows any other credential cue, and ``opaque`` is a long token that is not an ordinary word.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caretally.llm.char_network import AFTER, BEFORE, CandidateContext

RULE_KINDS = ("assign", "access", "hex")

# Maps each kind to its regex and minimum value length. The last capture group is the value.
_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
    "cued": (
        r"""(?i)(?:(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)["']?\x20*(?::=|=>|[:=])\x20*"""
        r"""|(?:bearer|password is|authorization: basic)\x20+|://[^\x00-\x20:/@]+:)["']?([^\x00-\x20"'@,;\[]+)""",
        6,
    ),
    "opaque": (r"([A-Za-z0-9][A-Za-z0-9+/_.-]{18,}[A-Za-z0-9]=?=?)", 20),
}
KINDS = tuple(_PATTERNS)

_NON_WORD_HINT_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]")


class Candidate(NamedTuple):
    """The span of a candidate value, in code points with an exclusive end. Any cue begins at ``match_start``."""

    kind: str
    start: int
    end: int
    match_start: int

    def in_context(self, text: str) -> CandidateContext:
        """Return the preceding context, the candidate value and the following context."""
        before = text[max(self.start - BEFORE, 0) : self.start]
        after = text[self.end : self.end + AFTER]
        return before, text[self.start : self.end], after


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return each text's candidates, sorted by start, then kind. Matches of a kind are leftmost and non-overlapping."""
    candidates_by_text: list[list[Candidate]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in _PATTERNS.items():
        regex = re.compile(pattern, re.ASCII)
        # Prefilter with Arrow's regex engine, which is much faster than Python's but only reports which texts match.
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        ):
            for match in regex.finditer(texts[row_index].as_py()):
                value = match[regex.groups]
                if len(value) >= min_length and (
                    kind != "opaque" or _NON_WORD_HINT_PATTERN.search(value)
                ):
                    candidates_by_text[row_index].append(
                        Candidate(kind, *match.span(regex.groups), match.start())
                    )
    return [
        sorted(candidates, key=lambda candidate: candidate.start)
        for candidates in candidates_by_text
    ]
