"""Tests for writing one file per partition key, both to a mounted disk and through Spark's writers."""

import pytest
from pyspark.sql import functions as F

from crosswake.jobs.case_files import write_case_files
from crosswake.sources.folders import Folder
from crosswake.sources.small_files import PartitionedFileWriter
from tests.rows import HEADER, A, B, as_line, collision

N_EVENTS = 12


def list_part_files(folder):
    return sorted(folder.glob("*/mmsi1=*/mmsi2=*/part-*"))


def contents(folder):
    return [
        (path.parent.relative_to(folder), path.suffix, path.read_bytes())
        for path in list_part_files(folder)
    ]


def test_case_files_are_written_by_multiple_tasks_and_match_across_file_systems(
    spark, tmp_path, monkeypatch
):
    # Synthetic field values that exercise CSV edge cases.
    remarks = ['"a,""b"""', " padded\t ", "", "Ærø \\", "#"]
    rows = [
        row
        for index in range(N_EVENTS)
        for row in collision(A + 10 * index, B + 10 * index, 3600 * index)
    ]
    lines = [
        f"{as_line(row)},{remarks[index % len(remarks)]}"
        for index, row in enumerate(rows)
    ]
    input_path = tmp_path / "day.csv"
    mounted_dir = tmp_path / "on disk 100%"
    remote_dir = tmp_path / "remote"
    input_path.write_text(
        "\n".join([f'{HEADER},"Zone, remark"', *lines]), encoding="utf-8"
    )

    write_case_files(spark, str(input_path), str(mounted_dir))
    monkeypatch.setattr(Folder, "mounted_path", None)
    write_case_files(spark, str(input_path), str(remote_dir))

    assert len(list_part_files(mounted_dir)) == 3 * N_EVENTS and contents(
        mounted_dir
    ) == contents(remote_dir)
    assert all(
        list(path.parent.iterdir()) == [path] for path in list_part_files(mounted_dir)
    )
    for kind in ("reports", "tracks", "maps"):
        task_ids = {
            path.name.split("-")[1] for path in (remote_dir / kind).glob("*/*/part-*")
        }
        assert len(task_ids) > 1 and (mounted_dir / kind / "_SUCCESS").exists()


def test_empty_input_writes_no_part_files_and_second_write_fails(spark, tmp_path):
    writer = PartitionedFileWriter(
        Folder(spark, str(tmp_path / "notes")), ["id"], n_files=0
    )
    df = spark.range(3).withColumn("line_no", F.lit(1))
    writer.text(df.limit(0), ["line_no"], F.lit("note"))
    with pytest.raises(FileExistsError):
        writer.text(df, ["line_no"], F.lit("note"))
    assert writer.folder.names() == ["_SUCCESS"]
