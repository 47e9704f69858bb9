"""Load and parse the license detection rules defined in ``license_signatures.txt``."""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple

# Tier -> (priority, confidence). A "phrase" is a bare mention; a "denial" only suppresses overlapping detections.
TIERS = {
    "phrase": (1, 0.5),
    "name": (2, 0.7),
    "version": (3, 0.9),
    "wording": (4, 0.95),
    "address": (4, 0.95),
    "tag": (5, 1.0),
    "denial": (6, 0.0),
}

_PATTERN_MACROS = {"LICENSE": "licen[sc]e", "VERSION": "(?:version |ver |v ?)?"}


class Signature(NamedTuple):
    """A regex ``pattern`` over lowercase, single-spaced words. Every match must contain one of the ``keywords``."""

    label: str
    tier: str
    keywords: tuple[str, ...]
    pattern: str


def parse_signatures(rules_text: str) -> list[Signature]:
    """Parse rules in the format documented in ``license_signatures.txt``."""
    signatures, tier = [], None
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("["):
            tier = line.strip("[]")
        elif line and not line.startswith("#"):
            if tier not in TIERS:
                raise ValueError(f"{line!r} is in none of the tiers {list(TIERS)}.")
            label, keywords, pattern = line.split(maxsplit=2)
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            signatures.append(
                Signature(label, tier, tuple(keywords.split(",")), pattern)
            )
    return signatures


def load_builtin_signatures() -> list[Signature]:
    """Load the built-in rules for common software, content and data licenses."""
    return parse_signatures(
        files(__package__)
        .joinpath("license_signatures.txt")
        .read_text(encoding="utf-8")
    )
