"""Hashing, masking and encryption of sensitive values. Null inputs always return null."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    right,
    sha2,
    substring_index,
    when,
)

from caretally.functions import ColumnOrName, as_column
from caretally.runtime.literals import literal_table

AES_KEY_LENGTHS = (16, 24, 32)


def salted_hash(salt: Column, *cols: ColumnOrName) -> Column:
    """Return the hex SHA-256 of the salt and columns joined by ``|``. Deterministic, so usable as a join key."""
    parts = [part for col in cols for part in (lit("|"), as_column(col).cast("string"))]
    return sha2(concat(salt, *parts), 256)


def mask_email(email: ColumnOrName) -> Column:
    """Replace everything before the last ``@`` with ``***``, or the whole value if it has no ``@``."""
    email = as_column(email)
    domain = when(
        email.contains("@"), concat(lit("@"), substring_index(email, "@", -1))
    ).otherwise("")
    return when(email.isNotNull(), concat(lit("***"), domain))


def mask_digits(text: ColumnOrName, visible_chars: int = 4) -> Column:
    """Replace each digit with ``X``, except in the last ``visible_chars`` characters."""
    prefix = left(text, length(text) - visible_chars)
    return concat(regexp_replace(prefix, "[0-9]", "X"), right(text, lit(visible_chars)))


def secret_literal(spark: SparkSession, value: str | bytes) -> Column:
    """Return a constant as a scalar subquery so that, unlike a literal, it stays out of query plans and event logs."""
    return literal_table(spark, [(value,)], "secret binary").scalar()


def aes_key(spark: SparkSession, key: bytes) -> Column:
    """Validate the key length and return a key column for :func:`encrypt` and :func:`decrypt`."""
    if len(key) not in AES_KEY_LENGTHS:
        raise ValueError(
            f"An AES key has one of the lengths {AES_KEY_LENGTHS}, not {len(key)} bytes."
        )
    return secret_literal(spark, key)


def encrypt(value: ColumnOrName, key: Column) -> Column:
    """Encrypt with AES-GCM and a fresh random nonce, so equal values produce different ciphertexts."""
    return aes_encrypt(as_column(value).cast("string"), key, lit("GCM"))


def decrypt(ciphertext: ColumnOrName, key: Column, sql_type: str) -> Column:
    """Decrypt the output of :func:`encrypt` and cast it to ``sql_type``. An incorrect key fails the job."""
    return aes_decrypt(ciphertext, key, lit("GCM")).cast("string").cast(sql_type)
