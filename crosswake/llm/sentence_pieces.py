"""Encode and decode text with a SentencePiece BPE model, matching the output of the sentencepiece library."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

from crosswake.llm.prefix_table import PrefixTable

_SPACE_MARK = "▁"
_BATCH_BYTES = 6_000_000

_Conversion = Callable[[pa.Array], list[pa.Array]]


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. Pieces are stored with plain spaces; ``surfaces`` maps each token ID to its decoded bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    end_id: int
    prefix: str

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file. It must be a BPE model with byte fallback and no text normalization."""
        proto = model_format.ModelProto.FromString(Path(path).read_bytes())
        trainer = proto.trainer_spec
        normalizer = proto.normalizer_spec
        piece_types = proto.SentencePiece
        if (
            trainer.model_type != trainer.BPE
            or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and leading spaces"
            )
        if (
            normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or not normalizer.escape_whitespaces
        ):
            raise ValueError(f"{path} normalises texts, which is not supported")

        ids, scores, byte_ids, surfaces = {}, {}, {}, []
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == piece_types.NORMAL:
                piece = entry.piece.replace(_SPACE_MARK, " ")
                ids[piece], scores[piece] = piece_id, entry.score
                surfaces.append(piece.encode())
            elif entry.type == piece_types.BYTE:
                byte = int(entry.piece.strip("<>"), 16)
                byte_ids[byte] = piece_id
                surfaces.append(bytes([byte]))
            elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
                surfaces.append(
                    trainer.unk_surface.encode()
                    if entry.type == piece_types.UNKNOWN
                    else b""
                )
            else:
                raise ValueError(
                    f"{path} has user-defined or unused pieces, which are not supported"
                )
        return cls(
            ids,
            scores,
            byte_ids,
            surfaces,
            trainer.eos_id,
            " " if normalizer.add_dummy_prefix else "",
        )


class PieceEncoder:
    """Per-task encoder that splits texts into words and encodes each distinct word once per batch."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._table = PrefixTable(
            model.ids, model.scores, [model.byte_ids[byte] for byte in range(256)]
        )
        self._spans_words = any(" " in piece.lstrip(" ") for piece in model.ids)

    def __call__(self, texts: pa.Array, add_end: bool = True) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        prefix = self._model.prefix
        utf8_texts = [
            (prefix + text.replace(_SPACE_MARK, " ")).encode() if text else b""
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])

        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        ids_by_word = self._table.encode(words.dictionary).take(words.indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if add_end:
            ids = np.insert(ids, offsets[1:], self._model.end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)


class PieceDecoder:
    """Per-task decoder that converts token IDs back to text."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._silent = {
            None,
            *(
                piece_id
                for piece_id, surface in enumerate(model.surfaces)
                if not surface
            ),
        }
        self._prefixed = {
            piece_id
            for piece, piece_id in model.ids.items()
            if piece[0] == model.prefix
        }

    def _text(self, ids: pa.ListScalar, data: bytes) -> str:
        content_ids = (
            piece_id for entry in ids if (piece_id := entry.as_py()) not in self._silent
        )
        if next(content_ids, None) in self._prefixed:
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids = id_lists.flatten()
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_numpy()])
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces)))
        surfaces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(pc.if_else(in_vocab, ids, None))
        )
        rows = zip(id_lists, pc.binary_join(surfaces, b"").to_pylist(), strict=True)
        texts = [
            self._text(row, data) if row.is_valid and data is not None else None
            for row, data in rows
        ]
        return pa.array(texts, pa.string())


def _replace_column(
    df: DataFrame,
    column: str,
    output_ddl: str,
    make_converter: Callable[[], _Conversion],
) -> DataFrame:
    """Replace ``column`` with the fields in ``output_ddl``, computed by a converter created once per task.

    Output is emitted in small batches because token IDs take more memory than the source text.
    """
    new_schema = StructType.fromDDL(output_ddl)
    df = df.drop(*(name for name in new_schema.names if name != column))
    # ``mapInArrow`` fails on names with dots or backticks, so temporarily rename pass-through columns to their index.
    renamed_df = df.toDF(
        *(
            column if name.lower() == column else str(i)
            for i, name in enumerate(df.columns)
        )
    )
    schema = StructType(renamed_df.drop(column).schema.fields + new_schema.fields)

    def convert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        converter = make_converter()
        for batch in batches:
            chunk_size = math.ceil(len(batch) / (batch.nbytes // _BATCH_BYTES + 1)) or 1
            for offset in range(0, len(batch), chunk_size):
                chunk = batch.slice(offset, chunk_size)
                yield pa.record_batch(
                    [*chunk.drop_columns(column).columns, *converter(chunk[column])],
                    schema.names,
                )

    return renamed_df.mapInArrow(convert_batches, schema).toDF(
        *df.drop(column).columns, *new_schema.names
    )


def encode(documents: DataFrame, model: PieceModel, add_end: bool = True) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without truncation. Null or empty text yields only EOS, if enabled.

    In this function and those below, every input row produces one output row, including duplicates. Other columns
    pass through unless their names collide with an output column.
    """

    def make_converter() -> _Conversion:
        encoder = PieceEncoder(model)
        return lambda texts: [encoder(texts, add_end)]

    return _replace_column(documents, "text", "ids array<int>", make_converter)


def count_tokens(
    documents: DataFrame, model: PieceModel, add_end: bool = True
) -> DataFrame:
    """Replace ``text`` with its token count, ``n_tokens``."""

    def make_converter() -> _Conversion:
        encoder = PieceEncoder(model)
        return lambda texts: [encoder(texts, add_end).value_lengths()]

    return _replace_column(documents, "text", "n_tokens int", make_converter)


def decode(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, or null if the array is null or has a null or out-of-vocabulary ID.

    Control tokens are dropped, and each invalid UTF-8 byte becomes U+FFFD.
    """

    def make_converter() -> _Conversion:
        decoder = PieceDecoder(model)
        return lambda ids: [decoder(ids)]

    return _replace_column(encoded_df, "ids", "text string", make_converter)


def encode_and_decode(
    documents: DataFrame, model: PieceModel, add_end: bool = True
) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and the round-trip ``decoded`` text in a single pass."""

    def make_converter() -> _Conversion:
        encoder = PieceEncoder(model)
        decoder = PieceDecoder(model)
        return lambda texts: [ids := encoder(texts, add_end), decoder(ids)]

    return _replace_column(
        documents, "text", "ids array<int>, decoded string", make_converter
    )
