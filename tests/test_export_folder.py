"""Test distributed listing of an upload folder. All files, including the malformed ones, are synthetic."""

import pytest
from pyspark.sql import DataFrameReader

from pulselake.datasets import HEALTH, WORKOUTS
from pulselake.operators.cleaning import clean_exports
from pulselake.operators.exports import inspect_files, filter_well_formed
from pulselake.sources import export_folder
from pulselake.sources.export_folder import read_export_folder
from tests.rows import DAY, make_upload, values


def put(root, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


@pytest.mark.parametrize(
    ("dataset", "line"), [(HEALTH, f"{DAY},5"), (WORKOUTS, f"Run,{DAY}")]
)
def test_file_listing_is_not_collected_on_driver(
    spark, tmp_path, monkeypatch, dataset, line
):
    content = make_upload(1, line, dataset=dataset)["content"].encode()
    root = put(
        tmp_path,
        {f"{account}/{dataset.file_name(DAY)}": content for account in range(40)},
    )
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda *_: pytest.fail("the folder was listed by a reader"),
    )
    files_df = read_export_folder(spark, root)
    assert not [file for file in files_df.inputFiles() if file.endswith(".csv")]
    cleaned_df = clean_exports(filter_well_formed(inspect_files(files_df)), dataset)
    assert values(cleaned_df, "account_id", "day") == [
        (account, 30) for account in range(40)
    ]


def test_distributed_listing_matches_spark_reader(spark, tmp_path, monkeypatch):
    included_files = {
        "7/a.csv": b"\xff,",
        "7/x/y/é 50%[1].csv": b"b",
        "8/no bytes.csv": b"",
        "c.csv": b"c",
        "_a=1/d.csv": b"d",
    }
    ignored_files = dict.fromkeys(
        [
            "7/.e.csv",
            "7/_f.csv",
            "_temporary/g.csv",
            "7/.git/h.csv",
            "7/i.txt",
            "7/j.CSV",
        ],
        b"x",
    )
    root = put(tmp_path / "raw zone", included_files | ignored_files)
    distributed_rows = values(read_export_folder(spark, root))
    monkeypatch.setattr(export_folder, "_open_folder", lambda _: None)
    assert distributed_rows == values(read_export_folder(spark, root))
    assert len(distributed_rows) == len(included_files)


def test_known_versions_are_not_opened(spark, tmp_path):
    root = put(tmp_path, {"1/a.csv": b"a", "2/b.csv": b"b"})
    new_files_df = read_export_folder(
        spark, root, known=read_export_folder(spark, root).filter("account_id = 1")
    )
    (tmp_path / "1/a.csv").unlink()
    assert values(new_files_df, "account_id", "content") == [(2, "b")]
