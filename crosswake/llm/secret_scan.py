"""Detect and redact credentials: a high-recall regex finds candidates and a random forest filters false positives.

The forest is trained with Spark ML and compiled to one SQL expression, so a scan runs in a single pass inside the
JVM, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.sources.scratch import materialize

CONTEXT_CHARS = 48
REPLACEMENT = "[SECRET]"

# Words that are common in identifiers and placeholders but not in generated secrets.
DICTIONARY = (
    "access account admin api app application array auth bar base bin buffer build cache change class client code "
    "com component config connection content context controller core create data default delete demo dev docs dummy "
    "enter env environment error event example factory false field file foo form from function get handler header "
    "here home host http image index input insert instance item java key lib list load local login main manager "
    "message method model module name new node none null number object option org page password path placeholder "
    "process project property provider public query read redacted replace request required resource response result "
    "sample secret server service session set setting share source src state static store string system table test "
    "text the time todo token true type undefined update user util value version view with write xxx your"
).split()
# Context keywords that indicate real credentials and false positives, respectively.
CREDENTIAL_WORDS = "auth|bearer|credential|key|pass|pwd|secret|token"
HARMLESS_WORDS = (
    "build|cache|checksum|commit|digest|etag|example|fingerprint|hash|integrity|md5|primary|public|request|revision"
    "|sha\\d|trace|uuid|version"
)
# Key and token prefixes used by well-known services.
KNOWN_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|hf_|npm_|eyJ|-----BEGIN"

_KEY_CHAR = "[A-Za-z0-9+/_-]"
_ASSIGNMENT = r"""[:=][ \t]{0,3}["']?"""
_BASE64 = "[A-Za-z0-9+/=]"
# Line breaks may be escaped, as in JSON.
_LINE_BREAK = r"(?:[ \t]*+(?:[\r\n]|\\[rn]))++[ \t]*+"
_SPACING = r"(?:\s|\\[rn])++"
# Stop at the next block to avoid rescanning the text for every unclosed block.
_CLOSED_BLOCK = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))++-----END [A-Z ]{1,50}-----"
_UNCLOSED_BLOCK = (
    rf"(?:{_SPACING}[A-Za-z][\w-]*+:(?:(?!\\[rn]|-----)[^\r\n])*+)*+"
    rf"(?:{_SPACING}{_BASE64}{{16,}}+)++"
    rf"""(?:{_LINE_BREAK}{_BASE64}++(?={_LINE_BREAK}|["'](?![^\s,;)\]}}])|[ \t]*+\z))?+"""
    rf"(?:{_LINE_BREAK}={_BASE64}{{4}})?+"
)
_CANDIDATE_PATTERNS = (
    # A private key block of any length, through its END line. If that is missing, match the headers, key material,
    # short final line and checksum.
    rf"-----BEGIN [A-Z ]{{0,30}}PRIVATE KEY[A-Z ]{{0,6}}-----(?:{_CLOSED_BLOCK}|{_UNCLOSED_BLOCK})",
    # A value assigned to a credential-like name. The first lookbehind is only a cheap pre-check.
    rf"""(?<={_ASSIGNMENT})(?<=(?i:key|pass|passwd|password|pwd|secret|token)["']?[ \t]{{0,3}}{_ASSIGNMENT})"""
    r"""[^\s"'`,;=][^\s"'`,;]{5,}+""",
    # A password embedded in a URL.
    r"(?<=:)(?<=://[^\s:/@]{0,40}:)[^\s/@]{4,200}+(?=@)",
    # A signed JSON Web Token (JWT).
    r"eyJ[\w-]{8,}+\.[\w-]++\.[\w-]++",
    # Any long run of key characters that is not a plain word.
    rf"(?={_KEY_CHAR}{{16}})(?![A-Za-z][a-z]*+(?!{_KEY_CHAR})){_KEY_CHAR}++(?:={{1,2}}+(?![\w+/]|[\"'][\w+/]))?",
)
CANDIDATE_PATTERN = f"(?<!{_KEY_CHAR})(?:{'|'.join(_CANDIDATE_PATTERNS)})"


def extract_candidate_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build a candidate's feature array from its value, surrounding text and source path."""
    length = F.greatest(F.length(value), F.lit(1))
    before = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
    after = F.lower(F.left(after, F.lit(CONTEXT_CHARS)))
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    preceding_words = F.regexp_extract(
        before, r"(?:[\w-]+[^\w\n]{1,4})?[\w-]*[^\w\n]{0,8}\z", 0
    )

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    features = {
        "length": length,
        "class_transitions": F.regexp_count(
            value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")
        )
        / length,
        "variety": F.size(F.array_distinct(F.split(value, "")))
        / F.least(length, F.lit(64)),
        "digits": match_ratio("[0-9]"),
        "separators": match_ratio("[-_/.]"),
        "known_prefix": value.rlike(f"^(?:{KNOWN_PREFIXES})"),
        "template": value.rlike(r"^(?:[<\[{%]|\$\{|\$[A-Z_]+$)|[(\[]$|\(\)"),
        "dictionary_coverage": match_ratio(f"(?i){dictionary_pattern}"),
        "path_of_settings": F.lower(path).rlike(
            r"\.env|conf|credential|secret|setting|deploy"
        ),
        "path_of_samples": F.lower(path).rlike(
            r"test|example|sample|fixture|docs?/|readme"
        ),
        "path_of_checksums": F.lower(path).rlike(r"lock|\.sum$|checksum|changelog"),
        "credential_before": preceding_words.rlike(CREDENTIAL_WORDS),
        "harmless_before": preceding_words.rlike(HARMLESS_WORDS),
        "harmless_after": after.rlike(rf"^[^\w\n]{{0,8}}(?:{HARMLESS_WORDS})\b"),
        "assigned": before.rlike(rf"{_ASSIGNMENT}\z"),
        "in_address": before.rlike(r"://[^\s:/@]*:\z") & after.startswith("@"),
    }
    return F.array(
        *(
            F.coalesce(feature.cast("double"), F.lit(0.0))
            for feature in features.values()
        )
    )


@dataclass(frozen=True)
class SecretForest:
    """Random forest stored as one SQL expression per tree.

    Each tree votes 1 or 0 on an array ``f`` built by ``extract_candidate_features`` with this ``dictionary``.
    """

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a Spark ML tree's debug string to nested SQL conditionals."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.removeprefix("Predict:"))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(f[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 25,
    max_depth: int = 9,
    max_findings: int = 100_000,
) -> SecretForest:
    """Train on labelled findings with ``value``, ``before`` and ``after`` context, ``path`` and ``is_secret``.

    Rows with a null value or label are dropped, and at most ``max_findings`` are sampled by hash. With no training
    examples, the forest classifies every candidate as a secret.
    """
    input_cols = [F.col(name) for name in ("value", "before", "after", "path")]
    train_df = materialize(
        findings.dropna(subset=["value", "is_secret"])
        .orderBy(F.xxhash64(*input_cols, "is_secret"))
        .limit(max_findings)
        .select(
            array_to_vector(extract_candidate_features(*input_cols, dictionary)).alias(
                "features"
            ),
            F.col("is_secret").cast("double").alias("label"),
        )
    )
    if train_df.isEmpty():
        return SecretForest(("1",), tuple(dictionary))
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=0
    )
    tree_dumps = [
        tree.toDebugString.splitlines()[1:] for tree in forest.fit(train_df).trees
    ]
    return SecretForest(
        tuple(_tree_to_sql(iter(lines)) for lines in tree_dumps), tuple(dictionary)
    )


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums by recursive doubling, which scales to texts with many candidates."""

    def add_shifted(acc: Column, stride: Column) -> Column:
        updated = F.transform(
            acc, lambda total, i: total + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )
        return F.when(stride < F.size(acc), updated).otherwise(acc)

    return F.aggregate(F.lit([1 << power for power in range(30)]), values, add_shifted)


def _scan(
    documents: DataFrame,
    forest: SecretForest,
    path: Column | str | None,
    min_probability: float,
) -> tuple[DataFrame, Column, Column]:
    """Return the documents with temporary columns appended, and expressions over them for findings and redaction."""
    # Make the prefix longer than any existing column name to avoid collisions.
    prefix = "w" * max(map(len, documents.columns)) + "ork"
    text, path = F.col("text"), (
        F.lit("") if path is None else F.coalesce(path).cast("string")
    )
    values = F.col(f"{prefix}_values")
    gaps = F.col(f"{prefix}_gaps")

    def extract_features(entry: Column) -> Column:
        return extract_candidate_features(
            entry["value"], entry["before"], entry["after"], path, forest.dictionary
        )

    def build_finding(entry: Column) -> Column:
        return F.struct(
            (entry["end"] - F.length(entry["value"])).alias("start"),
            F.length(entry["value"]).alias("length"),
            entry["probability"].alias("probability"),
            (entry["probability"] >= min_probability).alias("is_secret"),
        )

    def redact_segment(entry: Column) -> Column:
        output_value = F.when(
            entry["probability"] >= min_probability, REPLACEMENT
        ).otherwise(entry["value"])
        return F.concat_ws("", entry["before"], output_value)

    left_contexts = F.slice(gaps, 1, F.size(values))
    right_contexts = F.slice(gaps, 2, F.size(values))
    candidates = F.arrays_zip(
        values.alias("value"),
        left_contexts.alias("before"),
        right_contexts.alias("after"),
    )
    probabilities = F.expr(
        f"transform({prefix}_features, f -> ({' + '.join(forest.trees)}) / {len(forest.trees)})"
    )
    scored_cols = values.alias("value"), F.col(f"{prefix}_votes").alias("probability")
    ends = _prefix_sums(
        F.zip_with(
            left_contexts,
            values,
            lambda before, value: F.length(before) + F.length(value),
        )
    )
    segments = F.transform(
        F.arrays_zip(*scored_cols, gaps.alias("before")), redact_segment
    )
    scored_df = (
        documents.withColumn(
            f"{prefix}_values",
            F.regexp_extract_all(
                F.coalesce(text, F.lit("")), F.lit(CANDIDATE_PATTERN), 0
            ),
        )
        .withColumn(
            f"{prefix}_gaps",
            F.when(F.size(values) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
                F.array()
            ),
        )
        .withColumn(f"{prefix}_features", F.transform(candidates, extract_features))
        .withColumn(f"{prefix}_votes", probabilities)
    )
    findings = F.transform(F.arrays_zip(*scored_cols, ends.alias("end")), build_finding)
    return (
        scored_df,
        findings,
        F.when(F.size(values) > 0, F.array_join(segments, "")).otherwise(text),
    )


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: Column | str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Scan each row's full ``text`` and add ``findings`` and ``redacted`` columns.

    Each finding has the candidate's ``start`` (zero-based character offset), ``length``, ``probability`` (fraction
    of trees voting secret) and ``is_secret``. Only secrets are redacted. ``path`` is the source path and may be null.
    Null text stays null, and null or empty text has no findings. Every input row produces one output row, including
    duplicates. Other columns are preserved unless their names collide with the two output columns.
    """
    scored_df, findings, redacted = _scan(documents, forest, path, min_probability)
    result_df = scored_df.withColumns({"findings": findings, "redacted": redacted})
    return result_df.drop(*scored_df.columns[len(documents.columns) :])


def without_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: Column | str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Redact ``text``, preserving all rows and columns. An integer ``n_chars`` is recomputed where the text changed."""
    scored_df, _, redacted = _scan(documents, forest, path, min_probability)
    updates = {"text": redacted}
    if dict(documents.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = F.when(
            redacted != F.col("text"), F.length(redacted)
        ).otherwise(F.col("n_chars"))
    return scored_df.withColumns(updates).drop(
        *scored_df.columns[len(documents.columns) :]
    )
