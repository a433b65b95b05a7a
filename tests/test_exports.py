"""Exports: written CSV reads back with the same rows, in report order."""

from __future__ import annotations

from tillroll.plans import jobs
from tillroll.schemas import CUSTOMERS
from tillroll.session import fresh_dir
from tillroll.sources import csv_files
from tillroll.sources.tables import read_stored
from tillroll.sources.warehouse import from_table_folder


def test_reports_keep_their_order(spark, sf001):
    frames = jobs.sales_reports(from_table_folder(spark, fresh_dir(spark, "wh"), sf001).tables())
    out = fresh_dir(spark, "exports")
    summary = {r.report: r for r in jobs.export_reports(frames, out).collect()}
    for name in jobs.PUBLISHED_REPORTS:
        expected = [tuple(r) for r in frames[name].collect()]
        back = csv_files.read_csv(spark, csv_files.current_export(spark, out, name), frames[name].schema)
        assert [tuple(r) for r in back.collect()] == expected
        assert summary[name].num_rows == len(expected)
        assert summary[name].header == ",".join(frames[name].columns)


def test_second_export_becomes_current(spark, sf001):
    out = fresh_dir(spark, "exports")
    customers = read_stored(spark, sf001, "customers")
    first = csv_files.publish_export(customers.limit(3), out, "customers")
    second = csv_files.publish_export(customers, out, "customers")
    assert first != second
    assert csv_files.current_export(spark, out, "customers") == second
    back = csv_files.read_csv(spark, second, CUSTOMERS)
    assert sorted(back.collect()) == sorted(customers.collect())


def test_text_survives_round_trip(spark):
    # Made-up descriptions with the awkward characters an export can hold.
    texts = ['  leading and trailing  ', 'quote " inside', 'comma, inside', 'line\nbreak', 'accent é ü', '']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None)], "i int, t string")
    path = csv_files.write_csv(df, fresh_dir(spark, "csv") + "/t")
    back = csv_files.read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.i) == sorted(df.collect(), key=lambda r: r.i)


def test_views_in_both_scopes(spark, sf001):
    from tillroll.plans import views
    tables = from_table_folder(spark, fresh_dir(spark, "wh"), sf001).tables()
    local = {r.view_name: r.num_rows for r in views.publish_views(spark, tables, "2024-01-01").collect()}
    shared = {r.view_name: r.num_rows for r in views.publish_views(spark, tables, "2024-01-01", "global").collect()}
    assert local == shared and len(local) == 10
    other = spark.newSession()
    assert other.table("global_temp.vw_country_sales").count() == local["vw_country_sales"]
