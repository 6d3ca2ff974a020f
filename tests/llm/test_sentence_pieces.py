"""Tests for encoding and decoding against the sentencepiece library and a naive BPE implementation."""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from crosswake.llm.prefix_table import PrefixTable
from crosswake.llm.queries import PIECE_MODEL_FILE, load_piece_model, piece_round_trips
from crosswake.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    PieceModel,
    count_tokens,
    decode,
    encode,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    sort_nulls_last,
    prose,
    collect_sorted_tuples,
)

FRAGMENTS = [
    *" ▁\n\raé日🧿1",
    "  ",
    " " * 17,
    "the",
    "ing",
    "==",
    "-" * 9,
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def coders(model):
    return PieceEncoder(model), PieceDecoder(model)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_matches_sentencepiece(spark, corpus_dir, corpus_db, library):
    expected = []
    for doc_id, text in corpus_db.sql("SELECT doc_id, text FROM documents").fetchall():
        ids = library.encode(text, add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(library.decode(ids)),
            )
        )
    assert collect_sorted_tuples(
        piece_round_trips(spark, corpus_dir), "*"
    ) == sort_nulls_last(expected)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_and_decode_match_sentencepiece_for_arbitrary_text(
    coders, library, texts
):
    ids = coders[0](pa.array(texts))
    assert ids.to_pylist() == [library.encode(text, add_eos=True) for text in texts]
    assert coders[1](ids).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=100)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=4), st.integers(0, 4), max_size=40
    ),
    st.lists(st.text("aaabbc", max_size=14), min_size=1, max_size=20),
)
def test_prefix_table_matches_naive_bpe_including_tied_scores(merges, words):
    scores = {"a": 0, "b": 0, "c": 0, **merges}
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(scores)}

    def encode_naive_bpe(word):
        symbols = list(word)
        while candidates := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, pos = min(candidates)
            symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
        return [piece_ids[symbol] for symbol in symbols]

    words = [*words, ("".join(words) * 300)[:300]]
    table = PrefixTable(piece_ids, scores, range(1_000, 1_256))
    assert table.encode(pa.array(words).cast("binary")).to_pylist() == list(
        map(encode_naive_bpe, words)
    )


def test_edge_case_rows_round_trip_and_preserve_other_columns(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 5_000,
        prose(1, 2_000).replace(" ", ""),
        "twice",
        "twice",
    ]
    rows = [(None, text, "old", text) for text in texts]
    encoded = encode(
        frame(spark, rows, "doc_id int, text string, ids string, was string"),
        model,
        add_end=False,
    )
    assert encoded.columns == ["doc_id", "was", "ids"]
    assert collect_sorted_tuples(encoded, "was", "ids") == sort_nulls_last(
        (text, library.encode(text or "")) for text in texts
    )
    assert collect_sorted_tuples(
        decode(encoded, model), "was", "text"
    ) == sort_nulls_last((text, text or "") for text in texts)
    assert count_tokens(frame(spark, [(1, None)]), model).first().n_tokens == 1


def test_decode_matches_sentencepiece_for_non_canonical_ids(spark, model, library):
    valid_ids = [
        [],
        [0, 264, 0],
        [1, 264, 2, 264],
        [200, 264, 230, 150],
        [35, 264],
        [229, 153, 132, 264],
    ]
    ids_df = frame(
        spark,
        enumerate([*valid_ids, None, [264, None], [-1], [32_000]]),
        "n int, ids array<int>",
    )
    expected = [library.decode(ids) if ids else "" for ids in valid_ids] + [None] * 4
    assert [
        text for _, text in collect_sorted_tuples(decode(ids_df, model), "n", "text")
    ] == expected


def test_load_rejects_non_bpe_model(tmp_path):
    (tmp_path / "unigram.model").write_bytes(
        sentencepiece_model_pb2.ModelProto().SerializeToString()
    )
    with pytest.raises(ValueError, match="not a BPE model"):
        PieceModel.load(str(tmp_path / "unigram.model"))
