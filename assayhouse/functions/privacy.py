"""Expressions for masking and tokenizing account numbers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ACCOUNT_NUMBER = "(?i)ACC-[0-9]+"
REDACTED_ACCOUNT = "ACC-XXXX"

# The block size of SHA-256 and the inner and outer padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def mask_sql(column: str) -> str:
    """Build a SQL expression that masks all but the last two characters with X.

    Values of up to two characters are fully masked. Returns a string rather than a Column so
    that it can be used in a catalog view definition.
    """
    quoted_column = f"`{column}`"
    visible_length = f"IF(length({quoted_column}) > 2, 2, 0)"
    return f"repeat('X', length({quoted_column}) - {visible_length}) || right({quoted_column}, {visible_length})"


def hmac_token(spark: SparkSession, text: Column, secret: str) -> Column:
    """Compute the HMAC-SHA256 of ``text`` as 64 hex digits, without leaving the JVM.

    The key is passed as a scalar subquery, because a literal would be exposed in query plans and
    event logs.
    """
    if not secret:
        raise ValueError(
            "tokens need a secret: a plain hash of an account id is easily reversed"
        )
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")

    def build_padded_key(pad: int) -> Column:
        row = (bytes(byte ^ pad for byte in key),)
        return spark.createDataFrame([row], "padded_key binary").scalar()

    inner_digest = F.unhex(
        F.sha2(F.concat(build_padded_key(_INNER_PAD), text.cast("binary")), 256)
    )
    return F.sha2(F.concat(build_padded_key(_OUTER_PAD), inner_digest), 256)
