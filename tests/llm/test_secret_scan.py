"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import base64
import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from crosswake.llm.queries import secret_findings
from crosswake.llm.secret_scan import (
    REPLACEMENT,
    scan_secrets,
    train_secret_forest,
    without_secrets,
)
from crosswake.llm.starter_findings import generate_starter_findings
from crosswake.llm.tables import read_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    frame,
    sort_nulls_last,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = "q7Xk2Vb9Lr4Zt8Wn3Hc6Jd1Mf5Pg0YsKe2Ua"
SECRETS = [
    ('token = "{}" and more', HEX_TOKEN),
    ("curl -H 'Authorization: Bearer {}'", ALPHANUMERIC_TOKEN),
    ("é 🧿 see {}.", "ghp_" + ALPHANUMERIC_TOKEN),
    ("{}", "AKIA" + ALPHANUMERIC_TOKEN[:16].upper()),
    ("DB_PASSWORD={}\nPORT=1", "k3Vb9!Lq2z"),
    ("mysql://root:{}@db.test/shop", "Zt8Wn3Hc6J"),
    (
        "key:\n{}\ndone",
        "-----BEGIN RSA PRIVATE KEY-----\n"
        + f"{ALPHANUMERIC_TOKEN}{HEX_TOKEN}\n" * 20
        + "-----END RSA PRIVATE KEY-----",
    ),
]
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN} last week",
    f'"sha256": "{HEX_TOKEN}{HEX_TOKEN[:24]}"',
    'api_key = "YOUR_API_KEY_HERE"',
    "password: ${DB_PASSWORD}",
    "token = xxxxxxxxxxxxxxxxxxxxxxxx",
    "class AbstractSessionFactoryProvider extends Base",
    "order 4845168114407329 was SHIPPEDYESTERDAYEVENING",
    "request_id=3f2b8c1e-9a4d-4e7b-b6c2-0d5e8f7a1b93",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_starter_findings(spark))


def scan_texts(spark, forest, texts):
    return sorted(scan_secrets(frame(spark, enumerate(texts)), forest).collect())


def extract_secrets(row):
    return [
        row.text[finding.start :][: finding.length]
        for finding in row.findings
        if finding.is_secret
    ]


def test_detects_and_redacts_secrets(spark, forest):
    rows = scan_texts(
        spark, forest, [template.format(value) for template, value in SECRETS]
    )
    assert [extract_secrets(row) for row in rows] == [[value] for _, value in SECRETS]
    assert [row.redacted for row in rows] == [
        template.format(REPLACEMENT) for template, _ in SECRETS
    ]


def make_key_block_lines(n_bytes):
    # Not a real key: random bytes wrapped in PGP ASCII armor.
    body_lines = (
        base64.encodebytes(random.Random(n_bytes).randbytes(n_bytes))
        .decode()
        .splitlines()
    )
    header, footer = (
        f"-----{word} PGP PRIVATE KEY BLOCK-----" for word in ("BEGIN", "END")
    )
    return [
        header,
        "Version: Made-up 1.0",
        "Comment: https://keys.test",
        "",
        *body_lines,
        "=Ab3d",
        footer,
    ]


def test_key_block_of_any_length_is_single_finding(spark, forest):
    keys = [make_key_block_lines(57 * n_lines + 5) for n_lines in (10, 120, 5_000)]
    blocks = [
        separator.join(lines)
        for lines in keys
        for separator in ("\n", "\r\n", "\\n", "\n> ")
    ]
    blocks += [
        separator.join(lines[:-1])
        for lines in keys
        for separator in ("\n", "\r\n", "\\n", "\n  ")
    ]
    rows = scan_texts(spark, forest, [f"key:\n{block}\nand so on" for block in blocks])
    assert [len(row.findings) for row in rows] == [1] * len(blocks)
    assert {row.redacted for row in rows} == {f"key:\n{REPLACEMENT}\nand so on"}


def test_preserves_text_between_unclosed_key_block_and_next_block(spark, forest):
    lines = make_key_block_lines(575)
    text_between = "\n" + "and so on " * 1_000 + "\n"
    [row] = scan_texts(
        spark, forest, ["\n".join(lines[:-1]) + text_between + "\n".join(lines)]
    )
    assert row.redacted.split(REPLACEMENT) == ["", text_between, ""]


def test_preserves_secret_name_after_unclosed_key_block(spark, forest):
    [row] = scan_texts(
        spark,
        forest,
        ["\n".join([*make_key_block_lines(575)[:8], f'token="{HEX_TOKEN}"'])],
    )
    assert row.redacted == f'{REPLACEMENT}\ntoken="{REPLACEMENT}"'


def test_detects_random_keys_of_varying_length_in_prose(spark, forest):
    rng, texts = random.Random(1), []
    for seed in range(300):
        key_id = "AKIA" + "".join(
            rng.choices(string.ascii_uppercase + string.digits, k=16)
        )
        secrets = (
            f"password={rng.randbytes(6 + seed % 9).hex()}",
            f'token = "{rng.randbytes(20).hex()}"',
            key_id,
        )
        texts += [
            f"{prose(seed, 6)} {secret} {prose(seed + 1, 6)}" for secret in secrets
        ]
    assert [
        row.text
        for row in scan_texts(spark, forest, texts)
        if len(extract_secrets(row)) != 1
    ] == []


def test_forest_filters_out_false_positives(spark, forest):
    rows = scan_texts(spark, forest, NON_SECRETS)
    assert (
        all(row.findings for row in rows)
        and [row.redacted for row in rows] == NON_SECRETS
    )


def test_accuracy_on_held_out_findings(spark, forest):
    held_out_df = generate_starter_findings(spark, 1_000, first_seed=50_000)
    scanned_df = scan_secrets(
        held_out_df.withColumn("text", F.concat("before", "value", "after")),
        forest,
        path="path",
    )
    assert (
        scanned_df.filter(
            F.col("is_secret") == (F.col("redacted") != F.col("text"))
        ).count()
        >= 970
    )


def test_query_redacts_only_secret_tokens_in_sample_corpus(
    spark, corpus_dir, corpus_db
):
    expected = []
    for doc_id, text in corpus_db.sql("SELECT doc_id, text FROM documents").fetchall():
        redacted, n_secrets = re.subn(
            '(?i)(?<=token = ")[0-9a-f]{40}', REPLACEMENT, text
        )
        expected.append(
            (doc_id, n_secrets, hashlib.sha256(redacted.encode()).hexdigest())
        )
    assert any(n_secrets for _, n_secrets, _ in expected)
    assert collect_sorted_tuples(
        secret_findings(spark, corpus_dir), "doc_id", "n_secrets", "redacted_sha256"
    ) == sort_nulls_last(expected)


def test_forest_learns_false_positive_paths_from_labelled_findings(spark):
    schema = "value string, before string, after string, path string, is_secret boolean"
    labelled_rows = [
        (HEX_TOKEN, "token=", "", "tests/a.py", False),
        (HEX_TOKEN, "token=", None, None, True),
    ] * 20
    findings = frame(
        spark,
        [*labelled_rows, (None, "", "", "", True), (HEX_TOKEN, "", "", "", None)],
        schema,
    )
    files = frame(
        spark,
        [(f"token={HEX_TOKEN}", "main.py"), (f"token={HEX_TOKEN}", "tests/b.py")],
        "text string, file string",
    )
    for training_df, expected in [
        (findings, [REPLACEMENT, HEX_TOKEN]),
        (findings.limit(0), [REPLACEMENT] * 2),
    ]:
        actual = collect_sorted_tuples(
            scan_secrets(files, train_secret_forest(training_df), "file"),
            "file",
            "redacted",
        )
        assert [text.removeprefix("token=") for _, text in actual] == expected


def test_query_trains_on_labelled_findings_in_data_dir(spark, tmp_path):
    schema = "value string, before string, after string, path string, is_secret boolean"
    flipped_label_rows = [
        (HEX_TOKEN, "token=", "", "web", False),
        (HEX_TOKEN, "commit ", "", "web", True),
    ] * 20
    frame(spark, flipped_label_rows, schema).write.parquet(
        f"{tmp_path}/labelled_findings.parquet"
    )
    documents = frame(
        spark, [(1, f"token={HEX_TOKEN}"), (2, f"commit {HEX_TOKEN}")]
    ).withColumn("source", F.lit("web"))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(
        secret_findings(spark, str(tmp_path)), "doc_id", "n_secrets"
    ) == [(1, 0), (2, 1)]


def test_preserves_text_and_columns_of_edge_case_rows(spark, forest):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    documents = with_conflicting_columns(frame(spark, rows))
    scanned_df = scan_secrets(documents, forest, F.lit(None))
    assert scanned_df.columns == documents.columns
    assert collect_sorted_tuples(
        without_secrets(documents, forest), "*"
    ) == collect_sorted_tuples(documents, "*")
    assert (
        collect_sorted_tuples(scanned_df, "doc_id", "redacted") == rows
        and scanned_df.filter("text IS NULL").first().findings == []
    )


def test_detects_all_secrets_in_long_text(spark, forest):
    [row] = scan_texts(
        spark,
        forest,
        [LONG_TEXT + f'\ncommit {HEX_TOKEN}\ntoken = "{ALPHANUMERIC_TOKEN}"' * 1_500],
    )
    assert extract_secrets(row) == [
        ALPHANUMERIC_TOKEN
    ] * 1_500 and row.redacted == row.text.replace(ALPHANUMERIC_TOKEN, REPLACEMENT)


def test_scan_plan_has_no_python_udf_or_shuffle(spark, forest, corpus_dir, capsys):
    scan_secrets(read_table(spark, corpus_dir, "documents"), forest).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all(coalesce(text") == 1
    )
