"""Scanning a landing folder: file matching and the error for an empty folder."""

from __future__ import annotations

import os

import pytest

from conftest import table_dir
from tillroll.schemas import RAW_COLUMNS
from tillroll.session import fresh_dir
from tillroll.sources import csv_files
from tillroll.sources.landing import scan_landing_files
from tillroll.sources.tables import read_lines


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_empty_folder_is_an_error_naming_it(spark):
    folder = _local(fresh_dir(spark, "landing-empty"))
    os.makedirs(folder)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an export")
    with pytest.raises(FileNotFoundError, match=folder):
        scan_landing_files(spark, folder)


def test_upper_case_extension_is_read(spark):
    folder = _local(fresh_dir(spark, "landing-case"))
    lines = read_lines(spark, table_dir("sf0.001")).select("row_seq", *RAW_COLUMNS).limit(50)
    part_dir = csv_files.write_csv(lines.coalesce(1), f"{folder}/day")
    part = [n for n in os.listdir(part_dir) if n.endswith(".csv")][0]
    os.rename(os.path.join(part_dir, part), os.path.join(part_dir, "EXPORT_001.CSV"))
    got = scan_landing_files(spark, folder)
    assert got.count() == 50
    assert {r.source_file for r in got.select("source_file").distinct().collect()} == {"day/EXPORT_001.CSV"}
