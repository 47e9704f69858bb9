"""Generate synthetic labelled findings for a corpus that has not been reviewed yet.

Real secrets must not be stored as training data. Instead, random credential-like strings and benign lookalikes (hard
negatives) are inserted into corpus excerpts, then extracted with the same candidate search that a scan uses.
"""

from __future__ import annotations

import base64
import random
import re
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, xxhash64

from caretally.llm.secret_candidates import find_candidates
from caretally.llm.texts import sanitize_text
from caretally.runtime.literals import literal_table

FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_EXCERPT_CHARACTERS = 240
_BASE62 = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_PLAIN_WORDS = """account address builder client config customer default event factory handler image index loader
    manager message number object order parser reader report request response result server session stream""".split()
# Publicly documented prefixes of service tokens.
_TOKEN_PREFIXES = ("AIza", "ghp_", "glpat-", "hf_", "npm_", "sk-", "sk_live_", "xoxb-")
_PLACEHOLDERS = (
    "your_{}_here",
    "YOUR_API_KEY",
    "<{}-token>",
    "${{{}}}",
    "xxxxxxxxxxxx",
    "********",
    "os.environ",
)
_SECRET_TEMPLATES = (
    'token = "{}"',
    'TOKEN = "{}"',
    "password={}",
    "api_key: {}",
    "pwd={};",
    'private_key = "{}"',
    "Authorization: Bearer {}",
    '"credentials": "{}",',
    "DB_PASS={}",
    "ACCESS_KEY={}",
    "auth: '{}'",
    "passphrase => '{}'",
    "the password is {}",
    "postgres://admin:{}@db.example.com",
)
_BENIGN_TEMPLATES = (
    "commit {}",
    "sha256: {}",
    "md5 {}",
    "checksum={}",
    "request id {}",
    '"id": "{}",',
    "etag {}",
)


def bootstrap_findings(
    documents: DataFrame,
    n_examples: int = 8000,
    max_excerpts: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return ``FINDINGS_SCHEMA`` rows from ``n_examples`` synthetic strings in at most ``max_excerpts`` excerpts."""
    excerpts = _sample_excerpts(documents, max_excerpts) or [""]
    rng = random.Random(seed)
    examples = []
    for _ in range(n_examples):
        excerpt, is_secret = rng.choice(excerpts), rng.random() < 0.4
        words = rng.choice(
            [re.findall("[a-z]{3,}", excerpt) or _PLAIN_WORDS, _PLAIN_WORDS]
        )
        template, value = (
            _generate_secret(rng, words)
            if is_secret
            else _generate_hard_negative(rng, words)
        )
        insert_at, (prefix, suffix) = rng.randint(0, len(excerpt)), template.split("{}")
        before = (
            rng.choice([excerpt[:insert_at] + " ", excerpt[:insert_at] + "\n", ""])
            + prefix
        )
        after = suffix + rng.choice(
            [" " + excerpt[insert_at:], "\n" + excerpt[insert_at:], ""]
        )
        examples.append(
            (before + value + after, range(len(before), len(before + value)), is_secret)
        )

    candidates_by_text = find_candidates(
        pa.array([text for text, _, _ in examples], pa.string())
    )
    findings = [
        (candidate.kind, *candidate.in_context(text), is_secret)
        for (text, value_span, is_secret), candidates in zip(
            examples, candidates_by_text, strict=True
        )
        for candidate in candidates
        if candidate.start < value_span.stop and value_span.start < candidate.end
    ]
    return literal_table(documents.sparkSession, findings, FINDINGS_SCHEMA)


def _sample_excerpts(documents: DataFrame, max_excerpts: int) -> list[str]:
    text = sanitize_text("text")
    doc_hash = xxhash64("doc_id")
    start = pmod(F.hash(text), greatest(length(text) - _EXCERPT_CHARACTERS, lit(1))) + 1
    sampled_df = documents.where(
        pmod(doc_hash, lit(documents.count() // (2 * max_excerpts) + 1)) == 0
    )
    excerpts_df = sampled_df.select(
        doc_hash.alias("draw"),
        text.substr(start, lit(_EXCERPT_CHARACTERS)).alias("excerpt"),
    )
    return [
        row.excerpt for row in excerpts_df.orderBy("draw", "excerpt").take(max_excerpts)
    ]


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _generate_secret(rng: random.Random, words: list[str]) -> tuple[str, str]:
    """Return a template and a synthetic secret. Passwords and hexadecimal keys are identifiable only by their cue."""
    if rng.random() < 0.4:
        password = f"{rng.choice(words).capitalize()}{rng.randint(1, 9999)}{rng.choice(['', '!', '#', '$'])}"
        hex_key = _random_string(rng, _HEX, 24, 64)
        values = [
            password,
            _random_string(rng, _BASE62 + "!#$%&*", 8, 20),
            hex_key,
            hex_key.upper(),
        ]
        return rng.choice(_SECRET_TEMPLATES), rng.choice(values)
    values = [
        _random_string(rng, _BASE62, 20, 64),
        rng.choice(_TOKEN_PREFIXES) + _random_string(rng, _BASE62, 20, 48),
        rng.choice(["AKIA", "ASIA"])
        + _random_string(rng, string.ascii_uppercase + "234567", 16, 16),
        base64.b64encode(rng.randbytes(rng.randint(18, 48))).decode(),
        "eyJ" + ".".join(_random_string(rng, _BASE62 + "_-", 20, 50) for _ in range(3)),
    ]
    return rng.choice([rng.choice(_SECRET_TEMPLATES), "{}"]), rng.choice(values)


def _generate_hard_negative(rng: random.Random, words: list[str]) -> tuple[str, str]:
    """Return a template and a benign value: a placeholder after a cue, a checksum, or a name, number or address."""
    terms = rng.choices(words, k=rng.randint(3, 6))
    number = rng.randint(0, 2030)
    category_draw = rng.random()
    if category_draw < 0.25:
        values = [
            rng.choice(_PLACEHOLDERS).format(terms[0]),
            terms[0],
            f"{terms[0]}.{terms[1]}",
            f"get_{terms[0]}()",
        ]
        return rng.choice(_SECRET_TEMPLATES), rng.choice(values)
    random_uuid = str(uuid.UUID(int=rng.getrandbits(128)))
    if category_draw < 0.4:
        return rng.choice(_BENIGN_TEMPLATES), rng.choice(
            [_random_string(rng, _HEX, 32, 64), random_uuid]
        )
    email = f"{''.join(terms[:4])}.{number % 100}@mail{number % 10}.example.com"
    values = [
        random_uuid,
        terms[0]
        + "".join(word.capitalize() for word in terms[1:])
        + rng.choice(["", str(number % 65)]),
        rng.choice("_-./").join([*terms, str(number)]),
        "_".join([*terms, str(number)]).upper(),
        f"https://www.{terms[0]}.example.com{rng.choice(['', ':8080'])}/{number}/{terms[1]}-{terms[2]}.html",
        rng.choice([email, email.capitalize(), email.upper()]),
        f"{terms[0]}-{terms[1]}-{number % 20}.{number % 7}.{number % 13}-x86_64.tar.gz",
        f"{terms[0]}_{number:04}-{number % 12 + 1:02}-{number % 28 + 1:02}T{number % 24:02}-00-00.log",
        _random_string(rng, string.digits, 20, 32),
    ]
    return "{}", rng.choice(values)
