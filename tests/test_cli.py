"""The command line runs every step against a fresh warehouse."""

from __future__ import annotations

from conftest import table_dir
from tillroll.__main__ import main
from tillroll.schemas import RAW_COLUMNS
from tillroll.session import fresh_dir
from tillroll.sources import csv_files
from tillroll.sources.tables import read_lines
from tillroll.sources.warehouse import Warehouse


def test_command_line_runs_all_steps(spark, capsys):
    folder = table_dir("sf0.001")
    base = fresh_dir(spark, "cli")
    lines = read_lines(spark, folder).select("row_seq", *RAW_COLUMNS)
    csv_files.write_csv(lines, f"{base}/landing/export")
    main(["--warehouse", f"{base}/wh", "--landing", f"{base}/landing", "--exports", f"{base}/exports",
          "--seed-tables", folder, "--force"])
    out = capsys.readouterr().out
    for step in ("setup", "processing", "rfm", "sales"):
        assert step in out
    assert "skipped" not in out
    wh = Warehouse(spark, f"{base}/wh")
    assert wh.version() >= 3
    assert wh.table("customer_segments").count() == wh.table("customers").count()
