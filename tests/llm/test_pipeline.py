"""Tests for each pipeline stage on the sample corpus plus synthetic documents. The secret token is fake."""

import re
from collections import defaultdict

import pyarrow as pa
import pytest

import corpus_pipeline
from crosswake.llm import queries
from crosswake.llm.__main__ import main
from crosswake.llm.sentence_pieces import PieceDecoder
from crosswake.llm.tables import TABLES, read_table
from crosswake.sources.scratch import materialize_as_parquet
from tests.llm.corpus import frame, prose, with_conflicting_columns

ORIGINAL, REFORMATTED, EDITED, LEAKING, INSULTING, BLANK, REPEATED = range(5_000, 5_007)
STAGE_TEST_DOCUMENTS = [
    (ORIGINAL, prose(1, 5_000)),
    (REFORMATTED, prose(1, 5_000) + "\n"),
    (EDITED, prose(1, 5_000) + " more"),
    (LEAKING, f'{prose(2)} token = "9f2c41d7be0a83565c1e7ad4f0b92c68e3d15a7b"'),
    (INSULTING, f"{prose(3)} you stupid, pathetic, worthless idiot"),
    (BLANK, None),
    (REPEATED, prose(4)),
    (REPEATED, prose(4)),
]


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").unionByName(
        frame(spark, STAGE_TEST_DOCUMENTS), allowMissingColumns=True
    )
    docs, results = with_conflicting_columns(docs), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_parquet(stage(spark, docs, corpus_dir), name)
        results.append(docs.collect())

    assert [
        sorted(row.doc_id for row in rows if row.doc_id >= ORIGINAL)
        for rows in results[:4]
    ] == [
        [ORIGINAL, REFORMATTED, EDITED, LEAKING, BLANK, REPEATED, REPEATED],
        [REFORMATTED, EDITED, LEAKING, BLANK, REPEATED],
        [REFORMATTED, LEAKING, BLANK, REPEATED],
        [REFORMATTED, LEAKING, BLANK, REPEATED],
    ]
    redacted = {row.doc_id: row for row in results[3]}
    assert len(redacted) == len(results[2]) > 750
    assert redacted[LEAKING].text == f'{prose(2)} token = "[SECRET]"'
    assert redacted[LEAKING].n_chars == len(redacted[LEAKING].text)
    assert not any(
        re.search("[0-9a-f]{40}", row.text or "") for row in redacted.values()
    )

    token_ids_by_doc = defaultdict(list)
    for row in sorted(results[4], key=lambda row: row.token_start):
        token_ids_by_doc[row.doc_id] += row.ids
    decoded = PieceDecoder(queries.load_piece_model())(
        pa.array(token_ids_by_doc.values())
    ).to_pylist()
    assert dict(zip(token_ids_by_doc, decoded, strict=True)) == {
        doc_id: row.text or "" for doc_id, row in redacted.items()
    }


@pytest.fixture(scope="module")
def empty_dir(spark, corpus_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("run", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, empty_dir, run):
    assert run(spark, empty_dir).collect() == []


def test_cli_writes_query_output(spark, corpus_dir, tmp_path):
    main(
        ["piece_round_trips", "--data", corpus_dir, "--output", str(tmp_path / "out")],
        spark,
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == read_table(spark, corpus_dir, "documents").count()
    )
