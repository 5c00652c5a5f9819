"""Synthetic labelled findings to bootstrap training until a team has reviewed findings of its own.

All values come from a seeded random generator: credentials in their usual formats and contexts, and the
checksums, identifiers and placeholders that cause false positives. None is a real credential.
"""

from __future__ import annotations

import random
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.secret_candidates import find_candidates

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"

# Publicly known API key formats, as (prefix, alphabet, length after the prefix).
_PROVIDER_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("AIza", _URL_SAFE, 35),
    ("npm_", _ALPHANUMERIC, 36),
)
_SECRET_NAMES = "token api_key apiKey secret client_secret password db_passwd access_token auth secret_key pwd".split()
_HARMLESS_NAMES = "commit sha256 checksum md5 digest etag revision request_id uuid order cache_key integrity".split()
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name}={value}",
    '"{name}": "{value}",',
    "{name}: {value}",
    "{name} = '{value}'",
)
_PLACEHOLDERS = (
    "YOUR_API_KEY_HERE <your-token> changeme ${API_TOKEN} {{secret}} xxxxxxxxxxxxxxxx ******** REDACTED example "
    "0123456789abcdef 0000000000000000 insert-password-here os.environ[ process.env.API_KEY required undefined"
).split()
_WORDS = (
    "the and for with this that from use set get new user name value config service client request access account "
    "session default string create update read file data page list item number server manager handler factory news"
).split()
_CONFIG_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/secrets.tf",
    "app/settings.py",
    "home/.aws/credentials",
)
_SAMPLE_PATHS = (
    "docs/README.md",
    "tests/fixtures/sample.json",
    "package-lock.json",
    "examples/demo.py",
    "CHANGELOG",
)
_OTHER_PATHS = (
    "",
    "src/main.py",
    "forum",
    "web/page.html",
    "lib/client.js",
    "notes.txt",
)


def generate_synthetic_findings(
    spark: SparkSession, num_passages: int = 4000, seed: int = 0
) -> DataFrame:
    """Return candidates from synthetic passages, with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    generator = _PassageGenerator(seed)
    passages = [generator.passage(is_secret=i % 2 == 0) for i in range(num_passages)]
    rows = [
        {
            "value": candidate.value,
            "before": candidate.before,
            "after": candidate.after,
            "path": path,
            "is_secret": secret is not None
            and (candidate.value in secret or secret in candidate.value),
        }
        for (_, secret, path), candidates in zip(
            passages, find_candidates(pa.array([text for text, _, _ in passages]))
        )
        for candidate in candidates
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _PassageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def passage(self, is_secret: bool) -> tuple[str, str | None, str]:
        """Generate a passage and return its text, its embedded secret (or None) and a file path."""
        template, value = self._secret() if is_secret else self._look_alike()
        text = " ".join(
            [self._prose(), template.replace("{value}", value), self._prose()]
        )
        if self._random.random() < 0.1:
            text, value = text.upper(), value.upper()
        likely_paths, unlikely_paths = (
            (_CONFIG_PATHS, _SAMPLE_PATHS)
            if is_secret
            else (_SAMPLE_PATHS, _CONFIG_PATHS)
        )
        (paths,) = self._random.choices(
            [likely_paths, unlikely_paths, _OTHER_PATHS], weights=[3, 1, 6]
        )
        return text, value if is_secret else None, self._any(*paths)

    def _secret(self) -> tuple[str, str]:
        assignment = self._assignment(_SECRET_NAMES)
        prefix, alphabet, length = self._any(*_PROVIDER_FORMATS)
        jwt = "eyJhbGciOi{}.eyJ{}.{}".format(
            *(self._drawn(_URL_SAFE, size) for size in (26, 60, 43))
        )
        pem_label = self._any("RSA ", "EC ", "OPENSSH ", "") + "PRIVATE KEY"
        key_lines = [
            self._drawn(_BASE64, 64) for _ in range(self._random.randint(1, 6))
        ]
        private_key = "\n".join(
            [f"-----BEGIN {pem_label}-----", *key_lines, f"-----END {pem_label}-----"]
        )
        password = self._drawn(_ALPHANUMERIC + "!#%*", *range(10, 24))
        return self._any(
            (assignment, self._drawn(_HEX, 32, 40, 64)),
            (assignment, self._opaque()),
            (assignment, password),
            (self._any(assignment, "{value}"), prefix + self._drawn(alphabet, length)),
            (self._any(assignment, "{value}", "Authorization: Bearer {value}"), jwt),
            (
                self._any("Authorization: Bearer {value}", "the secret key is {value}"),
                self._opaque(),
            ),
            (self._login(), password),
            ("{value}", private_key),
        )

    def _look_alike(self) -> tuple[str, str]:
        assignment = self._assignment(_SECRET_NAMES)
        words = self._random.sample(_WORDS, self._random.randint(3, 6))
        identifier = self._any(
            "".join(map(str.title, words)),
            "_".join(words),
            "-".join(words),
            "/".join(words),
        )
        identifier += self._any("", "", "2", "-2021", "_v1")
        return self._any(
            (self._assignment(_HARMLESS_NAMES), self._opaque()),
            (self._any(*_HARMLESS_NAMES) + " {value}", self._opaque()),
            (
                self._any(
                    "{value}",
                    "https://example.org/{value}",
                    "data:image/png;base64,{value}",
                ),
                self._opaque(),
            ),
            (self._any(assignment, self._login()), self._any(*_PLACEHOLDERS)),
            (self._any(assignment, "{value}"), identifier),
            (
                assignment,
                self._any(
                    *_WORDS, self._word(3), self._word(5), ".".join(words[:3]) + "()"
                ),
            ),
            ("{value}", self._drawn(string.digits, *range(16, 24))),
            (
                "{value}",
                self._any(
                    self._word(12).upper(),
                    self._word(8).upper(),
                    self._any(*"-_/") * 32,
                ),
            ),
        )

    def _assignment(self, names: list[str]) -> str:
        return self._any(*_ASSIGNMENT_TEMPLATES).replace("{name}", self._any(*names))

    def _login(self) -> str:
        scheme = self._any("postgres", "https", self._word(2))
        user = self._any("admin", "user", self._word(2))
        return f"{scheme}://{user}:{{value}}@{self._word(3)}.invalid/{self._word(2)}"

    def _opaque(self) -> str:
        """Generate a high-entropy string that only its context identifies as a credential or a checksum."""
        return self._any(
            self._drawn(_HEX, 32, 40, 64),
            self._drawn(_ALPHANUMERIC, 20, 32, 40),
            self._drawn(_BASE64, 27, 43, 86) + "=",
            str(uuid.UUID(int=self._random.getrandbits(128))),
        )

    def _prose(self) -> str:
        """Generate filler text from real words and pseudowords, to approximate text in any language."""
        count = self._random.randint(0, 5)
        return " ".join(
            self._any(self._any(*_WORDS), self._word(3), self._word(4))
            for _ in range(count)
        )

    def _word(self, num_syllables: int) -> str:
        return "".join(
            self._drawn("bcdghlmnrstw", 1, 1, 2) + self._any(*"aeiou")
            for _ in range(num_syllables)
        )

    def _drawn(self, alphabet: str, *lengths: int) -> str:
        return "".join(self._random.choices(alphabet, k=self._any(*lengths)))

    def _any(self, *choices):
        return self._random.choice(choices)
