"""Resumable backfill of both usage tables over a date range."""

import datetime as dt
import logging
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyband.functions.dates import iso_date, parse_day
from tallyband.plans.usage.daily import app_category_daily, publish_daily
from tallyband.plans.usage.feeds import DAY, conform_date_column
from tallyband.plans.usage.timeband import app_category_timeband, publish_timeband
from tallyband.sources.folders import Folder, Ledger
from tallyband.sources.parquet import scan_parquet

log = logging.getLogger(__name__)

# Listed in dependency order; each job writes to a subdirectory of the same name.
JOBS = ("daily", "timeband")
DAYS_PER_STEP = 14


@dataclass(frozen=True)
class Backfill:
    """Runs the daily job, then the time-band job, for each valid date in the daily feed within an optional range."""

    usage: DataFrame
    events: DataFrame
    categories: DataFrame
    output_dir: str
    first_day: str | dt.date | None = None
    last_day: str | dt.date | None = None

    def run(
        self, days_per_step: int = DAYS_PER_STEP, max_steps: int | None = None
    ) -> list[tuple[str, list[str]]]:
        """Run the pending steps, up to ``max_steps``, and return each step's job and days.

        A step runs one job for a batch of days, which share input scans. The days are checkpointed only after the
        write commits, so the next run overwrites any partial output from a failed step.
        """
        ledgers = {
            job: Ledger(self.usage.sparkSession, f"{self.output_dir}/_finished/{job}")
            for job in JOBS
        }
        completed_days = {
            job: set(ledger.finished()) for job, ledger in ledgers.items()
        }
        steps = [
            (job, pending_days)
            for days in batched(
                sorted(row[DAY] for row in self._days().collect()), days_per_step
            )
            for job in JOBS
            if (pending_days := [day for day in days if day not in completed_days[job]])
        ][:max_steps]
        for job, days in steps:
            if job == "daily":
                publish_daily(self.usage, days, self._path(job))
            else:
                publish_timeband(
                    self.events,
                    self.categories,
                    self.table("daily"),
                    days,
                    self._path(job),
                )
            ledgers[job].record(*days)
            log.info("%s job finished for %s to %s", job, days[0], days[-1])
        return steps

    def table(self, job: str) -> DataFrame:
        """Read the job's output table, or return an empty DataFrame with its schema if it does not exist yet."""
        template = app_category_daily(self.usage)
        if job == "timeband":
            template = app_category_timeband(self.events, self.categories, template)
        spark = self.usage.sparkSession
        path = self._path(job)
        return (
            scan_parquet(spark, path, template.schema)
            if Folder(spark, path).exists()
            else template.limit(0)
        )

    def report(self) -> DataFrame:
        """Return each output table's row count and volume per day, with 0 for days without data."""
        report = self._days()
        for job in JOBS:
            measures = (
                count("*").alias(f"{job}_rows"),
                F.sum("total_volume_byte").alias(f"{job}_volume_byte"),
            )
            report = report.join(
                self.table(job).groupBy(DAY).agg(*measures), DAY, "left"
            )
        return report.fillna(0)

    def _path(self, job: str) -> str:
        return f"{self.output_dir}/{job}"

    def _days(self) -> DataFrame:
        start_date = (
            dt.date.min if self.first_day is None else parse_day(self.first_day)
        )
        end_date = dt.date.max if self.last_day is None else parse_day(self.last_day)
        if start_date > end_date:
            raise ValueError(
                f"the first day {start_date} is after the last day {end_date}"
            )
        date_filter = (
            col(DAY).between(start_date.isoformat(), end_date.isoformat())
            & iso_date(col(DAY)).isNotNull()
        )
        return (
            conform_date_column(self.usage).select(DAY).filter(date_filter).distinct()
        )
