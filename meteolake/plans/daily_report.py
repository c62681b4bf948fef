"""The daily batch report.

Reads six-field daily CSV files with a fixed schema (a file whose header
differs is rejected), cleans them, and reports record counts, overall,
monthly and yearly metrics, day-over-day changes, the hottest and coldest
days, the warmest and coolest year and the first-to-last-year trend.

The cleaned rows are written once to the output folder and every report is
computed from that copy, so the cleaning (a shuffle over all rows) runs a
single time and a lost executor costs a re-read of Parquet, not a re-run of
the cleaning.  Only the raw row count reads the CSV again.

Run as a program it writes each report as Parquet below the output folder;
any error ends it with a non-zero status::

    python -m meteolake.plans.daily_report INPUT_CSV OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import cleaning, metrics, trends
from meteolake.session import build_session, work_dir
from meteolake.sources.csv import read_daily_csv
from meteolake.sources.store import write_parts


@dataclass
class DailyReport:
    record_counts: DataFrame
    overall: DataFrame
    monthly: DataFrame
    yearly: DataFrame
    daily_change: DataFrame
    hottest: DataFrame
    coldest: DataFrame
    extreme_years: DataFrame
    yearly_trend: DataFrame


def daily_batch_report(spark: SparkSession, csv_path: str, out_dir: str | None = None,
                       top_k: int = 5) -> DailyReport:
    """Build every part of the report; the cleaned rows are materialised once."""
    out_dir = out_dir or work_dir(spark, "daily-report")
    raw = read_daily_csv(spark, csv_path)
    clean_path = f"{out_dir}/clean"
    cleaning.clean_daily(raw).write.mode("overwrite").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    yearly = metrics.yearly_metrics(clean)
    return DailyReport(
        record_counts=cleaning.record_counts(raw, clean),
        overall=metrics.overall_metrics(clean),
        monthly=metrics.monthly_metrics(clean),
        yearly=yearly,
        daily_change=trends.daily_temp_change(clean),
        hottest=trends.hottest_days(clean, top_k),
        coldest=trends.coldest_days(clean, top_k),
        extreme_years=trends.extreme_years(yearly),
        yearly_trend=trends.yearly_trend(yearly),
    )


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_csv")
    parser.add_argument("output_folder")
    args = parser.parse_args(argv)
    spark = build_session("daily-batch-report")
    report = daily_batch_report(spark, args.input_csv, args.output_folder)
    write_parts(report, args.output_folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
