"""Synthetic labelled findings for training the secret scanner until you have reviewed findings of your own.

Every value is generated from a hash of its row number; none is, or ever was, a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswake.llm.secret_scan import DICTIONARY

CREDENTIAL_NAMES = "token api_key apiKey API_KEY secret client_secret access_token AUTH_TOKEN secret_key password X-Api-Key".split()
PASSWORD_NAMES = "password passwd pwd DB_PASSWORD admin_pass secret".split()
HARMLESS_NAMES = "commit sha256 checksum md5 etag request_id trace_id revision cache_key public_key id ref".split()
ASSIGNMENTS = ['%s = "', "%s = '", "%s=", "%s: ", '"%s": "', 'export %s="']
SETTINGS_PATHS = [
    ".env",
    "config/production.yml",
    "deploy/values.yaml",
    "app/settings.py",
]
CHECKSUM_PATHS = ["package-lock.json", "go.sum", "CHANGELOG.md"]
SAMPLE_PATHS = [
    "README.md",
    "docs/setup.md",
    "examples/client.py",
    "tests/test_login.py",
]
PLAIN_PATHS = ["", "web", "forum", "src/main.py", "lib/client.js", "notes.txt"]


def _random_hex(salt: str) -> Column:
    return F.sha2(F.concat(F.lit(salt), F.col("id")), 512)


def _random_int(salt: str, min_value: int, max_value: int) -> Column:
    return (
        F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(max_value - min_value + 1))
        + min_value
    ).cast("int")


def _random_choice(salt: str, options: Sequence[Column | str]) -> Column:
    return F.array(*map(F.lit, options))[_random_int(salt, 0, len(options) - 1)]


def _random_words(salt: str, min_words: int, max_words: int) -> Column:
    words = F.split(F.lit(" ".join(DICTIONARY)), " ")
    positions = F.sequence(F.lit(1), _random_int(salt, min_words, max_words))
    sampled = F.transform(
        positions,
        lambda n: words[F.pmod(F.hash(F.lit(salt), "id", n), F.lit(len(DICTIONARY)))],
    )
    return F.array_join(sampled, " ")


def _build_finding_components() -> dict[str, Column]:
    """Build the intermediate columns used to generate each row's finding."""
    encoded = F.regexp_replace(F.base64(F.unhex(_random_hex("key"))), r"[\s=]", "")
    return {
        "hex": _random_hex("digest"),
        "encoded": encoded,
        "plain": F.translate(encoded, "+/", "aZ"),
        "words": _random_words("words", 3, 6),
        "prose": _random_choice(
            "prose", ["", "\n", "and so on. ", "see ", "it was ", "| ", "of the "]
        ),
        "assignment": _random_choice("assignment", ASSIGNMENTS),
    }


def _build_finding_templates() -> list[tuple[bool, Column, Column, list[str]]]:
    """Build one template per finding type: (is secret, value, preceding context, typical paths)."""
    hexadecimal, encoded, alnum, words = map(
        F.col, ("hex", "encoded", "plain", "words")
    )
    digest = F.left(
        hexadecimal,
        _random_choice("digest", [_random_int("short", 16, 31), 32, 40, 40, 48, 64]),
    )
    random_token = F.left(
        _random_choice("alphabet", [alnum, encoded]), _random_int("generated", 20, 64)
    )
    uuid = F.regexp_replace(
        hexadecimal, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    opaque_token = _random_choice(
        "opaque", [digest, digest, random_token, random_token, uuid]
    )
    known_format_secrets = [
        F.concat(F.lit("AKIA"), F.upper(alnum.substr(1, 16))),
        F.concat(
            _random_choice(
                "issuer", ["ghp_", "AIza", "sk_live_", "sk-", "glpat-", "hf_", "xoxb-"]
            ),
            alnum.substr(1, 36),
        ),
        F.format_string(
            "eyJ%s.eyJ%s.%s", alnum.substr(1, 33), alnum, alnum.substr(40, 43)
        ),
        F.format_string(
            "-----BEGIN %1$s KEY-----\n%2$s\n%2$s\n-----END %1$s KEY-----",
            F.lit("PRIVATE"),
            encoded,
        ),
    ]
    password = F.left(
        _random_choice("keyboard", [alnum, F.lower(alnum), hexadecimal]),
        _random_int("password", 7, 24),
    )
    password = F.concat(password, _random_choice("sign", ["", "", "", "!", "#7", "$2"]))
    digits = F.translate(hexadecimal, "abcdef", "123456")
    letters = F.translate(hexadecimal, "0123456789", "hinorstuel")
    number = F.left(digits, _random_int("number", 16, 20))
    grouped_digits = F.regexp_replace(
        digits, "^(.{4})(.{4})(.{4})(.{4}).*", "$1-$2-$3-$4"
    )
    long_word = F.left(letters, _random_int("word", 16, 28))
    compound_word = F.overlay(
        long_word,
        _random_choice("joint", ["-", "/", "_", "T"]),
        _random_int("place", 4, 12),
    )
    benign_text = _random_choice(
        "wording", [number, grouped_digits, F.upper(long_word), compound_word]
    )
    delimited_words = [F.translate(words, " ", separator) for separator in "_-/"]
    identifier = _random_choice(
        "style", [F.replace(F.initcap(words), F.lit(" ")), *delimited_words]
    )
    constant = F.upper(F.translate(words, " ", "_"))
    templates = [
        F.format_string(fmt, constant)
        for fmt in ("<%s>", "${%s}", "$%s", "{{%s}}", "env.%s", "%s")
    ]
    redacted = F.repeat(
        _random_choice("blank", ["x", "X", "*", "0"]), _random_int("blanks", 6, 40)
    )
    dummy = _random_choice(
        "stand-in",
        [
            "changeme",
            "password",
            "required",
            "string",
            "[SECRET]",
            "os.getenv(",
            "input()",
        ],
    )
    placeholder = _random_choice(
        "placeholder",
        [_random_choice("template", templates), identifier, redacted, dummy],
    )

    def build_assignment(names: list[str]) -> Column:
        return F.printf("assignment", _random_choice("name", names))

    no_prefix = F.lit("")
    url_prefix = F.lit("postgres://app:")
    auth_prefix = _random_choice(
        "announced",
        ["Authorization: Bearer ", "my token is ", "with the key ", "--token "],
    )
    benign_prefix = _random_choice(
        "cited",
        [no_prefix, F.concat(_random_choice("name", HARMLESS_NAMES), F.lit(" "))],
    )
    credential_prefix = build_assignment(CREDENTIAL_NAMES)
    return [
        (True, opaque_token, credential_prefix, SETTINGS_PATHS),
        (
            True,
            opaque_token,
            _random_choice("context", [credential_prefix, auth_prefix]),
            SETTINGS_PATHS,
        ),
        (
            True,
            _random_choice("issued", known_format_secrets),
            _random_choice("context", [no_prefix, no_prefix, credential_prefix]),
            SETTINGS_PATHS,
        ),
        (
            True,
            password,
            _random_choice(
                "context",
                [build_assignment(PASSWORD_NAMES), credential_prefix, url_prefix],
            ),
            SETTINGS_PATHS,
        ),
        (
            False,
            opaque_token,
            _random_choice(
                "context", [build_assignment(HARMLESS_NAMES), benign_prefix]
            ),
            CHECKSUM_PATHS,
        ),
        (
            False,
            placeholder,
            _random_choice(
                "context",
                [credential_prefix, credential_prefix, auth_prefix, url_prefix],
            ),
            SAMPLE_PATHS,
        ),
        (
            False,
            identifier,
            _random_choice(
                "context", [no_prefix, build_assignment(HARMLESS_NAMES), auth_prefix]
            ),
            PLAIN_PATHS,
        ),
        (
            False,
            benign_text,
            _random_choice("context", [benign_prefix, no_prefix, auth_prefix]),
            PLAIN_PATHS,
        ),
    ]


def generate_starter_findings(
    spark: SparkSession, n_findings: int = 6_000, first_seed: int = 0
) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``, deterministic per seed."""
    generic_path = _random_choice(
        "anywhere", 3 * PLAIN_PATHS + SETTINGS_PATHS + SAMPLE_PATHS
    )
    candidates = [
        F.struct(
            value.alias("value"),
            F.concat("prose", prefix).alias("before"),
            _random_choice(
                "path", [generic_path, generic_path, _random_choice("usual", paths)]
            ).alias("path"),
            F.lit(is_secret).alias("is_secret"),
        )
        for is_secret, value, prefix, paths in _build_finding_templates()
    ]
    df = spark.range(first_seed, first_seed + n_findings, numPartitions=1).withColumns(
        _build_finding_components()
    )
    terminator = F.when(F.col("before").contains("://"), "@db/").otherwise(
        F.regexp_extract("before", "[\"']?$", 0)
    )
    inline_comment = F.when(F.col("is_secret"), " # rotate").otherwise(" # example")
    suffix = F.concat(
        terminator,
        _random_choice(
            "after", ["", "\n", " and then", ",\n", ". Next", inline_comment]
        ),
    )
    return (
        df.select("id", F.inline(F.array(_random_choice("kind", candidates))))
        .withColumn("after", suffix)
        .drop("id")
    )
