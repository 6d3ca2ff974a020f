"""Compression-based language identification: predict the language whose dictionary compresses the text best.

Each language is modelled by a Zstandard raw-content dictionary of passages sampled from its training documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from crosswake.sources.scratch import materialize

UNDETERMINED = "und"

_COMPRESSION_LEVEL = 6
# Longer segments would mostly be compressed against their own content rather than the dictionary.
_SEGMENT_BYTES = 2_048
_RESULT_TYPE = pa.struct(
    {
        "language": pa.string(),
        "closest": pa.string(),
        "margin": pa.float64(),
        "confidence": pa.float64(),
    }
)


def _build_compressor(passages: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        passages, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)


def _classify_text(
    text: str | None,
    compressors: dict[str, zstandard.ZstdCompressor],
    min_margin: float,
) -> tuple:
    if not compressors or not any(map(str.isalpha, text or "")):
        return UNDETERMINED, UNDETERMINED, 0.0, 0.0
    content = memoryview(text.lower().encode())
    segments = [
        content[start : start + _SEGMENT_BYTES]
        for start in range(0, len(content), _SEGMENT_BYTES)
    ]
    sizes = {
        lang: sum(map(len, map(compressor.compress, segments)))
        for lang, compressor in compressors.items()
    }
    closest, (best_size, *other_sizes) = min(sizes, key=sizes.get), sorted(
        sizes.values()
    )
    margin = 1 - best_size / other_sizes[0] if other_sizes else 1.0
    temperature = math.sqrt(best_size) / 4
    confidence = 1 / (
        1 + sum(math.exp((best_size - size) / temperature) for size in other_sizes)
    )
    return (
        closest if margin >= min_margin else UNDETERMINED,
        closest,
        margin,
        confidence,
    )


@dataclass(frozen=True)
class LanguageModel:
    """Raw-content compression dictionaries by language, ordered from most to least frequent language."""

    dictionaries: dict[str, bytes]

    def identify(self, text: Column | str, min_margin: float = 0.02) -> Column:
        """Identify the language of the full text, case-insensitively, and return a struct column.

        ``closest`` is the language with the smallest compressed size, with ties going to the most frequent language.
        ``margin`` is the fraction of bytes saved relative to the runner-up. ``language`` equals ``closest``, or "und"
        if the margin is below ``min_margin``. ``confidence`` is a softmax over all compressed sizes, scaled for noise
        that grows with the square root of the size. Null text, text without letters, or a model without languages
        yields ``("und", "und", 0.0, 0.0)``.
        """

        def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = {
                language: _build_compressor(passages)
                for language, passages in self.dictionaries.items()
            }
            for texts in batches:
                yield pa.array(
                    [
                        _classify_text(text.as_py(), compressors, min_margin)
                        for text in texts
                    ],
                    _RESULT_TYPE,
                )

        return F.arrow_udf(classify_batches, from_arrow_type(_RESULT_TYPE))(text)


def train_language_model(
    documents: DataFrame,
    passages_per_language: int = 384,
    passage_chars: int = 512,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model using only ``text`` and ``lang``, skipping rows with a null language or no letters.

    Each dictionary holds one passage from each of at most ``passages_per_language`` distinct texts. Both the texts
    and the passage offsets are sampled by hash. Raises ``ValueError`` for more than ``max_languages`` languages.
    """
    valid_documents = documents.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    hashed_texts = valid_documents.select(
        "lang", "text", F.xxhash64("text").alias("draw")
    )
    hashes = materialize(hashed_texts.drop("text").distinct())
    text_counts = dict(
        hashes.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")

    # Hashes are uniform, so a hash's value estimates its rank and only the lowest few per language need sorting.
    count_map = F.map_from_arrays(
        F.lit(list(text_counts)), F.lit(list(text_counts.values()))
    ).cast("map<string, bigint>")
    estimated_rank = (F.col("draw") / 2.0**64 + 0.5) * count_map[F.col("lang")]
    candidates = hashes.filter(estimated_rank <= 2 * passages_per_language + 50)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_hashes = candidates.withColumn("place", rank).filter(
        F.col("place") <= passages_per_language
    )

    start = (
        F.pmod("draw", F.greatest(F.length("text") - passage_chars + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpts = F.collect_set(F.substring("text", start, passage_chars))
    passages = dict(
        hashed_texts.join(F.broadcast(sampled_hashes), ["lang", "draw"])
        .groupBy("lang")
        .agg(excerpts)
        .collect()
    )
    return LanguageModel(
        {
            lang: "\n".join(sorted(passages[lang])).lower().encode()
            for lang in text_counts
        }
    )
