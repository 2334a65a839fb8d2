"""Synthetic labeled findings to train on until enough real findings have been reviewed.

All values are randomly generated in publicly documented formats; none is a real credential.
"""

from __future__ import annotations

import string
import uuid
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_URL_SAFE = _BASE62 + "-_"
_HEX = string.digits + "ABCDEF"
_SYMBOLS = "!#$%&*+-?@^_~"

# (prefix, alphabet, length) of tokens whose prefix identifies the issuer.
_API_TOKEN_FORMATS = [
    ("ghp_", _BASE62, 36),
    ("glpat-", _URL_SAFE, 20),
    ("sk_live_", _BASE62, 24),
    ("sk-", _BASE62, 48),
    ("xoxb-", _BASE62, 40),
    ("AIza", _URL_SAFE, 35),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("npm_", _BASE62, 36),
    ("hf_", _BASE62, 34),
    ("eyJ", _URL_SAFE, 120),
]

# Context templates that suggest a secret, a public value, or neither.
_SECRET_CONTEXTS = [
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    'curl -H "X-Api-Key: {}" ',
    "aws_secret_access_key = {}",
    'private_key: "{}"',
    "export SIGNING_KEY={}",
    "pwd={};",
    "DB_PASS={}",
    "passphrase: {}",
    'password: "{}"',
    "ADMIN_PASSWORD='{}'",
    '"auth": "{}",',
    "credentials = '{}'",
    "postgres://admin:{}@db.example.com/main",
    "https://deploy:{}@example.org/",
    "my access key is {}",
    "log in with the password {}",
]
_PUBLIC_CONTEXTS = [
    "sha256: {}",
    "MD5 checksum {}",
    "commit {}",
    'integrity="{}"',
    'ETag: "{}"',
    "request id {}",
    "trace_id={}",
    "serial number {}",
    "order no. {}",
    "data:image/png;base64,{}",
    "https://example.com/watch?v={}",
]
_NEUTRAL_CONTEXTS = ["{}", "{}", "{}.", '"{}"', "({})", "`{}`", "value = {}", "| {} |"]

_TERMS = (
    "account build cache client config data default error factory file handler image index layout "
    "manager message module number page release report request response server service session"
).split()
_STOP_WORDS = (
    "the of and to in is for with see use this der und für les été que también".split()
)


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate synthetic (before, candidate, after, is_secret) rows, about half of them secrets."""
    random = Random(seed)
    findings = [_random_finding(random) for _ in range(n_findings)]
    return spark.createDataFrame(pa.Table.from_pylist(findings))


def _random_finding(random: Random) -> dict:
    mixed_contexts = _SECRET_CONTEXTS + 2 * _NEUTRAL_CONTEXTS
    generate_value, contexts, is_secret = random.choice(
        [
            (_random_api_token, mixed_contexts, True),
            (_random_string, _SECRET_CONTEXTS, True),
            (_random_password, _SECRET_CONTEXTS, True),
            (_random_string, _PUBLIC_CONTEXTS, False),
            (_random_non_secret, mixed_contexts, False),
            (_random_non_secret, _PUBLIC_CONTEXTS + 2 * _NEUTRAL_CONTEXTS, False),
        ]
    )
    before, after = random.choice(contexts).split("{}")
    return {
        "before": _random_prose(random) + random.choice(" \n") + before,
        "candidate": generate_value(random),
        "after": after + random.choice(" \n") + _random_prose(random),
        "is_secret": is_secret,
    }


def _random_chars(random: Random, alphabet: str, length: int) -> str:
    return "".join(random.choices(alphabet, k=length))


def _random_api_token(random: Random) -> str:
    prefix, alphabet, length = random.choice(_API_TOKEN_FORMATS)
    return prefix + _random_chars(random, alphabet, length)


def _random_string(random: Random) -> str:
    alphabet = random.choice([_BASE62, _BASE64, _URL_SAFE, _HEX, _HEX.lower()])
    return _random_chars(random, alphabet, random.choice([20, 24, 32, 40, 44, 64]))


def _random_password(random: Random) -> str:
    return _random_chars(
        random, _BASE62 + random.choice(["", _SYMBOLS]), random.randint(8, 20)
    )


def _random_non_secret(random: Random) -> str:
    words = random.sample(_TERMS, random.randint(2, 5))
    number = random.randint(1, 2030)
    return random.choice(
        [
            "".join(map(str.title, words)),
            f"get{''.join(map(str.title, words))}V{number % 9}",
            f"{'_'.join(words)}_{number}",
            f"{'_'.join(words).upper()}_{number}",
            f"{'-'.join(words)}-{number}-x86_64",
            f"/{'/'.join(words)}/v{number}",
            f"{number:04d}-{number % 12 + 1:02d}-{number % 28 + 1:02d}T08-30-00Z-{words[0]}",
            str(uuid.UUID(int=random.getrandbits(128), version=4)),
            f"Your{words[0].title()}KeyHere{number}",
            random.choice(_API_TOKEN_FORMATS)[0]
            + random.choice("xX0") * random.randint(16, 36),
        ]
    )


def _random_prose(random: Random) -> str:
    pseudowords = [
        _random_chars(random, "aeiouhlnrst", random.randint(2, 9)) for _ in range(3)
    ]
    words = random.sample(
        random.sample(_TERMS + _STOP_WORDS, 5) + pseudowords, random.randint(0, 8)
    )
    return " ".join(
        word + random.choice(["", "", "", ",", "."]) for word in words
    ).capitalize()
