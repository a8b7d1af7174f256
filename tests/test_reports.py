"""Report writing round trips and the refresh entry point."""

import os

import pytest

from stockcast import schemas
from stockcast.plans import jobs
from stockcast.plans.refresh import REPORTS, refresh_reports
from stockcast.sources.reports import write_report
from stockcast.sources.tables import read_table


def test_csv_round_trip(spark, tmp_folder):
    # Made-up labels with quotes, commas, accents and an empty text.
    rows = [(1, "P1", 'Tubo 1/2" PVC, gris', 3, 1.0, 11.0), (2, "", "Ñandú Ø 32", None, 6.0, 30.25), (3, None, None, 4, -1.0, 365.0)]
    df = spark.createDataFrame(rows, schemas.PRODUCTS)
    path = os.path.join(tmp_folder, "report")
    write_report(df, path)
    write_report(df, path)
    back = read_table(spark, path, schemas.PRODUCTS, fmt="csv")
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted([(1, "P1", 'Tubo 1/2" PVC, gris', 3, 1.0, 11.0), (2, None, "Ñandú Ø 32", None, 6.0, 30.25), (3, None, None, 4, -1.0, 365.0)])


def test_refresh_writes_five_reports(spark, small_dir, tmp_folder):
    out = os.path.join(tmp_folder, "reports")
    counts = {r.report: r.rows for r in refresh_reports(spark, small_dir, out).collect()}
    assert set(counts) == set(REPORTS)
    assert counts["rotation"] == jobs.rotation_report_job(spark, small_dir).count()
    assert counts["ventas_top"] == jobs.top_sales_job(spark, small_dir).count()
    assert counts["stock_almacen"] == jobs.warehouse_stock_job(spark, small_dir).count()
    assert counts["forecast_chart"] == jobs.forecast_chart_baselines_job(spark, small_dir).count()
    for name in REPORTS:
        assert os.path.exists(os.path.join(out, name, "_SUCCESS"))


def test_rejects_go_to_quarantine(spark, small_dir, tmp_folder):
    out = jobs.product_rejects_job(spark, small_dir, tmp_folder)
    assert os.path.exists(os.path.join(tmp_folder, "product_rejects", "_SUCCESS"))
    clean = jobs.clean_products_job(spark, small_dir).count()
    raw = spark.read.parquet(os.path.join(small_dir, "products.parquet")).count()
    assert out.count() + clean == raw


REPORT_JOBS = {
    "rotation": jobs.rotation_report_job,
    "rotation_legacy": jobs.rotation_report_legacy_job,
    "ventas_top": jobs.top_sales_job,
    "productos_params": jobs.product_parameters_job,
    "stock_almacen": jobs.warehouse_stock_job,
    "forecast_chart": jobs.forecast_chart_baselines_job,
}


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_jobs_write_what_they_return(spark, small_dir, tmp_folder, name):
    rows = REPORT_JOBS[name](spark, small_dir, tmp_folder)
    written = spark.read.csv(os.path.join(tmp_folder, name), header=True, escape='"', multiLine=True)
    assert written.columns == rows.columns and written.count() == rows.count() > 0
    found = rows.collect()
    if name == "ventas_top":
        assert found == sorted(found, key=lambda r: (-r.frecuencia_venta, r.product_id))
    if name == "forecast_chart":
        assert "" in {r.modelo for r in found}
