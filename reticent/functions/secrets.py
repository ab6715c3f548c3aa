"""Identifiers and noise that an attacker cannot predict or reproduce."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# For trial runs only. Anyone with access to this file can recompute values derived from this key.
TRIAL_SECRET = "not-a-real-secret"

# SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_BLOCK_BYTES = 64
_HMAC_PAD_BYTES = {"inner": 0x36, "outer": 0x5C}


def random_id() -> Column:
    """Generate a random UUID per row. It changes on every evaluation, so materialize it before use.

    Spark's `uuid()` uses a seeded generator. The seed appears in the query plan and the outputs
    reveal their generation order, which would allow row-level linkage between two releases.
    The JVM's UUIDs come from a cryptographically secure generator.
    """
    return F.expr("java_method('java.util.UUID', 'randomUUID')")


def hmac_sha256(spark: SparkSession, secret: str, message: Column) -> Column:
    """Return the HMAC-SHA256 of the UTF-8 `message` as a lowercase hex string.

    The key is passed as a scalar subquery rather than a literal to keep it out of query
    plans and the event logs that record them.
    """
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key_block = key.ljust(_BLOCK_BYTES, b"\0")
    padded_keys = spark.createDataFrame(
        pa.table(
            {
                name: [bytes(b ^ pad for b in key_block)]
                for name, pad in _HMAC_PAD_BYTES.items()
            }
        )
    )
    inner_hash = F.sha2(
        F.concat(padded_keys.select("inner").scalar(), message.cast("binary")), 256
    )
    return F.sha2(
        F.concat(padded_keys.select("outer").scalar(), F.unhex(inner_hash)), 256
    )


def laplace_noise(digest: str, scale: float) -> Column:
    """Derive deterministic Laplace noise from a hex digest, as a signed exponential sample."""
    uniform = (
        f"(CAST(conv(substr({digest}, 2, 13), 16, 10) AS double) + 0.5) / pow(2, 52)"
    )
    return F.expr(
        f"if(substr({digest}, 1, 1) < '8', 1, -1) * ln({uniform}) * double({scale})"
    )
