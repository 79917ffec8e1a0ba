"""KPI audit jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghostwatch.operators import kpis as K
from ghostwatch.plans import common as C
from ghostwatch.session import run_dir
from ghostwatch.sources.sinks import write_table


def publish_kpis(kpis: DataFrame, out: str) -> DataFrame:
    """Write the published KPI table and, beside it, the rows whose key conflicts."""
    clean, conflicts = K.split_conflicts(kpis)
    write_table(K.with_change(clean), os.path.join(out, "published"))
    write_table(conflicts, os.path.join(out, "conflicts"))
    return kpis.sparkSession.read.parquet(os.path.join(out, "published"))


def kpi_audit_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the KPI reports with the fixed schema, set conflicts aside, publish with pct_change."""
    return publish_kpis(C.tables(spark, folder).kpi_reports, run_dir(spark, "kpi_reports"))


def kpi_pct_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change from the 2019 baseline for non-target KPI rows."""
    return K.kpi_pct_change(C.tables(spark, folder).kpi_reports)


def kpi_target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Progress towards programme targets."""
    return K.kpi_target_attainment(C.tables(spark, folder).kpi_reports)


def kpi_combined_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Published combined boardings against the sum of the phases."""
    return K.kpi_combined_phases(C.tables(spark, folder).kpi_reports)


def kpi_reform_vs_control(spark: SparkSession, folder: str) -> DataFrame:
    """Boardings growth on redesigned routes against the control group."""
    return K.kpi_reform_vs_control(C.tables(spark, folder).kpi_reports)


def kpi_deterioration(spark: SparkSession, folder: str) -> DataFrame:
    """Phases improved or worse on lost kilometres."""
    return K.kpi_deterioration(C.tables(spark, folder).kpi_reports)


def kpi_by_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Wide table of operating metrics by report, phase and spine."""
    return K.kpi_by_spine(C.tables(spark, folder).kpi_reports)


def kpi_report_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Report labels parsed into dates and quarters."""
    return K.kpi_report_periods(C.tables(spark, folder).kpi_reports)


def kpi_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the transcribed CSV files, publish them and match them with the table form.

    Writes ``loaded`` (the records) and ``agreement`` (one row: whether both
    forms hold the same records equally often).
    """
    t, out = C.tables(spark, folder), run_dir(spark, "kpi_csv")
    path = os.path.join(out, "loaded")
    write_table(K.parse_kpi_files(t.kpi_csv_files), path)
    matched = K.match_forms(spark.read.parquet(path), t.kpi_reports)
    differing = F.count_if(F.col("csv_rows") != F.col("table_rows"))
    write_table(matched.agg((differing == 0).alias("forms_agree")), os.path.join(out, "agreement"))
    return matched
