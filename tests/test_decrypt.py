"""Tests that compare decryption with direct calls to the JVM cipher. All keys and values are synthetic."""

from __future__ import annotations

import base64
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from lakeferry.queries import rows as queries
from tests.support import plain
from tests.support.compare import assert_rows

KEY = b"made-up key of thirty-two bytes!"
KEY_NAME = "projects/p q/locations/l/keyRings/r/cryptoKeys/k"
ENCRYPT, DECRYPT = 1, 2


def run_cipher(spark, mode: int, key: bytes, nonce: bytes, data: bytes) -> bytes:
    crypto = spark._jvm.javax.crypto
    cipher = crypto.Cipher.getInstance("AES/GCM/NoPadding")
    cipher.init(
        mode,
        crypto.spec.SecretKeySpec(key, "AES"),
        crypto.spec.GCMParameterSpec(128, nonce),
    )
    return bytes(cipher.doFinal(data))


def encrypt_to_base64(spark, plaintext: bytes) -> str:
    return base64.b64encode(
        bytes(12) + run_cipher(spark, ENCRYPT, KEY, bytes(12), plaintext)
    ).decode()


def test_sample_values_match_brute_force(spark, sample_dir):
    keys = {key.key_name: key.key_bytes for key in plain.read(sample_dir, "key_ring")}

    def decrypt(key_name: str | None, text: str | None) -> tuple[str, str | None]:
        if key_name is None:
            return "clear", text
        if not re.fullmatch(
            "projects/[^/]+/locations/{0}/keyRings/{0}/cryptoKeys/{0}".format(
                r"(?a:[\w-]{1,63})"
            ),
            key_name,
        ):
            return "bad_key_name", None
        if key_name not in keys:
            return "unknown_key", None
        try:
            raw = base64.b64decode(
                text if "=" in text else text + "=" * (-len(text) % 4), validate=True
            )
            return (
                "decrypted",
                run_cipher(spark, DECRYPT, keys[key_name], raw[:12], raw[12:]).decode(),
            )
        except (TypeError, ValueError, Py4JJavaError, PySparkException):
            return "bad_value", None

    expected = [
        (row.value_id, *decrypt(row.key_name, row.sealed_text))
        for row in plain.read(sample_dir, "sealed_values")
    ]
    assert_rows(queries.decrypt_column(spark, sample_dir), expected)
