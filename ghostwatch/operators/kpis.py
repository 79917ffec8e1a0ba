"""KPI audit: published performance indicators against their 2019 baselines.

KPI rows are long-form ``(report_date, nrd_phase, metric)`` facts. The change
column uses two formulas: ``100 * (current - baseline) / baseline`` for phase
and network rows, and ``100 * current / target`` for 'Programme Total' rows,
which hold programme targets. Both round half to even to one decimal.
``nrd_phase`` mixes phases with totals, so sums filter on it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghostwatch.functions.columns import month_start, pct_change, pct_of
from ghostwatch.schemas import KPI_KEY, KPI_REPORTS

PROGRAMME = "Programme Total"
COMBINED = "Combined Phases"
CONTROL = "No Phase"
PHASE_PREFIX = "Phase "
BOARDINGS = "pax_boardings_million"
LOST_KM = "lost_km_pct"

# The operating metrics of the wide report, in column order.
OPERATING_METRICS = (
    "scheduled_km_million",
    "pax_boardings_million",
    "punctuality_pct",
    "ewt_minutes",
    "lost_km_pct",
    "csat_net_satisfied_pct",
    "cost_per_km_eur",
)

_QUARTER = r"^\s*Q(\d)-(\d{4})\s*$"


def read_kpi_csv(spark, path: str) -> DataFrame:
    """Read transcribed KPI reports from CSV with the fixed schema; empty fields are null."""
    return (
        spark.read.schema(KPI_REPORTS)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .option("emptyValue", None)
        .csv(path)
    )


def parse_kpi_files(files: DataFrame) -> DataFrame:
    """The records of transcribed CSV files held whole in ``content``, with the fixed schema.

    The first line that is not blank names the columns. Lines end in LF or
    CRLF, and an empty field is null.
    """
    lines = F.filter(F.split("content", "\r?\n"), lambda line: F.trim(line) != "")
    records = files.select(F.posexplode(lines).alias("at", "line")).filter(F.col("at") > 0)
    parsed = F.from_csv("line", F.lit(KPI_REPORTS.simpleString()[len("struct<"):-1].replace(":", " ")), {"nullValue": ""})
    return records.select(parsed.alias("r")).select("r.*")


def match_forms(loaded: DataFrame, table: DataFrame) -> DataFrame:
    """How often each distinct KPI record occurs in the loaded files and in the table form."""
    both = loaded.withColumn("_file", F.lit(True)).unionByName(conform(table).withColumn("_file", F.lit(False)))
    return both.groupBy(*KPI_REPORTS.fieldNames()).agg(
        F.count_if("_file").alias("csv_rows"), F.count_if(~F.col("_file")).alias("table_rows")
    )


def conform(kpis: DataFrame) -> DataFrame:
    """Cast a KPI table to the fixed schema, in its column order."""
    return kpis.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in KPI_REPORTS.fields])


def split_conflicts(kpis: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct rows whose key is unique, and the rows of keys that repeat with other values."""
    rows = conform(kpis).distinct()
    counts = rows.groupBy(*KPI_KEY).agg(F.count(F.lit(1)).alias("_n"))
    clean = rows.join(counts.filter(F.col("_n") == 1), KPI_KEY, "left_semi")
    conflicts = rows.join(counts.filter(F.col("_n") > 1), KPI_KEY, "left_semi")
    return clean, conflicts


def with_change(kpis: DataFrame) -> DataFrame:
    """Add pct_change with the formula each kind of row uses, and report_month."""
    base, cur = "value_2019_baseline", "value_current"
    return kpis.withColumn(
        "pct_change",
        F.when(F.col("nrd_phase") == PROGRAMME, pct_of(base, cur)).otherwise(pct_change(base, cur)),
    ).withColumn("report_month", month_start("report_date"))


def kpi_pct_change(kpis: DataFrame) -> DataFrame:
    """Change from the 2019 baseline for every row that is not a programme target."""
    return (
        conform(kpis).distinct()
        .filter(F.col("nrd_phase") != PROGRAMME)
        .select("report_date", "nrd_phase", "metric", "value_2019_baseline", "value_current",
                pct_change("value_2019_baseline", "value_current").alias("pct_change"))
    )


def kpi_target_attainment(kpis: DataFrame) -> DataFrame:
    """Current value as a percentage of the target, for 'Programme Total' rows."""
    return (
        conform(kpis).distinct()
        .filter(F.col("nrd_phase") == PROGRAMME)
        .select("report_date", "metric", "value_2019_baseline", "value_current",
                pct_of("value_2019_baseline", "value_current").alias("attainment_pct"))
    )


def kpi_combined_phases(kpis: DataFrame, metric: str = BOARDINGS) -> DataFrame:
    """Published combined value against the sum of the phases, per report."""
    rows = conform(kpis).distinct().filter(F.col("metric") == metric)
    is_phase = F.col("nrd_phase").startswith(PHASE_PREFIX)
    is_combined = F.col("nrd_phase") == COMBINED
    agg = rows.groupBy("report_date").agg(
        F.count(F.when(is_phase, 1)).alias("phases"),
        F.sum(F.when(is_phase, F.col("value_2019_baseline"))).alias("sb"),
        F.sum(F.when(is_phase, F.col("value_current"))).alias("sc"),
        F.max(F.when(is_combined, F.col("value_2019_baseline"))).alias("pb"),
        F.max(F.when(is_combined, F.col("value_current"))).alias("pc"),
    )
    d12 = "decimal(12,2)"
    return agg.select(
        "report_date",
        "phases",
        F.col("sb").cast(d12).alias("summed_baseline"),
        F.col("sc").cast(d12).alias("summed_current"),
        F.col("pb").cast("decimal(10,2)").alias("published_baseline"),
        F.col("pc").cast("decimal(10,2)").alias("published_current"),
        (F.col("pb") - F.col("sb")).cast(d12).alias("diff_baseline"),
        (F.col("pc") - F.col("sc")).cast(d12).alias("diff_current"),
    )


def kpi_reform_vs_control(kpis: DataFrame, metric: str = BOARDINGS) -> DataFrame:
    """Growth on redesigned routes ('Combined Phases') against the rest ('No Phase')."""
    rows = conform(kpis).distinct().filter(F.col("metric") == metric).withColumn(
        "pct", pct_change("value_2019_baseline", "value_current")
    )
    return rows.groupBy("report_date").agg(
        F.max(F.when(F.col("nrd_phase") == COMBINED, F.col("pct"))).alias("reformed_pct"),
        F.max(F.when(F.col("nrd_phase") == CONTROL, F.col("pct"))).alias("control_pct"),
    )


def kpi_deterioration(kpis: DataFrame, metric: str = LOST_KM, lower_is_better: bool = True) -> DataFrame:
    """Label each rollout phase improved or worse on ``metric``, per report."""
    base, cur = F.col("value_2019_baseline"), F.col("value_current")
    worse, better = (cur > base, cur < base) if lower_is_better else (cur < base, cur > base)
    return (
        conform(kpis).distinct()
        .filter((F.col("metric") == metric) & F.col("nrd_phase").startswith(PHASE_PREFIX))
        .select(
            "report_date", "nrd_phase", "spine", "value_2019_baseline", "value_current",
            pct_change("value_2019_baseline", "value_current").alias("change_pct"),
            F.when(worse, "worse").when(better, "improved").when(cur == base, "unchanged")
            .alias("verdict"),
        )
    )


def kpi_by_spine(kpis: DataFrame, metrics=OPERATING_METRICS) -> DataFrame:
    """Operating metrics by report, phase and spine, each beside its baseline."""
    rows = conform(kpis).distinct().filter(F.col("nrd_phase") != PROGRAMME)
    cells = []
    for m in metrics:
        is_m = F.col("metric") == m
        cells.append(F.max(F.when(is_m, F.col("value_2019_baseline"))).alias(f"{m}_baseline"))
        cells.append(F.max(F.when(is_m, F.col("value_current"))).alias(f"{m}_current"))
    return rows.groupBy("report_date", "nrd_phase", "spine").agg(*cells)


def kpi_report_periods(kpis: DataFrame) -> DataFrame:
    """Report labels parsed into a month and the two compared quarters, with time order."""
    pairs = kpis.select("report_date", "comparison_period").distinct()
    parts = F.split(F.col("comparison_period"), " vs ")
    first, second = parts.getItem(0), parts.getItem(1)

    def part(text, group):
        value = F.regexp_extract(F.coalesce(text, F.lit("")), _QUARTER, group)
        return F.when(value != "", value.cast("int"))

    parsed = pairs.select(
        "report_date",
        "comparison_period",
        month_start("report_date").alias("report_month"),
        part(F.when(F.size(parts) == 2, first), 1).alias("base_quarter"),
        part(F.when(F.size(parts) == 2, first), 2).alias("base_year"),
        part(F.when(F.size(parts) == 2, second), 1).alias("current_quarter"),
        part(F.when(F.size(parts) == 2, second), 2).alias("current_year"),
    )
    months = parsed.select("report_month").filter(F.col("report_month").isNotNull()).distinct()
    ordered = months.select(
        "report_month",
        F.row_number().over(Window.orderBy("report_month")).cast("int").alias("report_order"),
    )
    return parsed.join(ordered, "report_month", "left").select(
        "report_date", "comparison_period", "report_month", "base_quarter", "base_year",
        "current_quarter", "current_year", "report_order",
    )
