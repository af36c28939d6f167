"""Replaying the intake day by day, as the daily ingest + analytics reruns would.

Day ``d`` is the ``dt=YYYY-MM-DD`` date in a line's ``src_path``.  Each day the
latest record per id among that day's lines replaces the stored rows with that id,
then the analytics run over the whole base table and upsert the six result
tables.  Rows are never deleted from result tables, so a student stays in every
cohort it entered on any day, with the values of the last day it qualified.

Two implementations:

* :class:`DailyReplay` is the operational job: each day has one commit, which makes
  the new versions of all seven tables current at once, so a stopped run resumes at
  the first unfinished day and never shows a part of one.
* :func:`replay_outcome` computes the same final tables in one set-based pass:
  every id's versions (stored row, then one per day it appears) are laid out on
  the day axis, each cohort row comes from the last evaluated version that
  qualified, and the per-year counts come from running sums of per-day changes.
  Nothing is looped per day, so it scales with the data, not the number of days.
"""

from __future__ import annotations

import uuid
from collections import Counter, deque
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from campusflow import schema as S
from campusflow.functions import gpa as G
from campusflow.operators import cohorts as C
from campusflow.operators.latest import latest_per_key
from campusflow.plans import analytics as AN
from campusflow.plans import ingest as IN
from campusflow.session import new_work_dir
from campusflow.sources.keyed_table import KeyedTable
from campusflow.sources.store import one_row_per_id, scan_store

BASE = "student_store"  # the base table's name in the commit log
DAY_PATTERN = r"dt=(\d{4}-\d{2}-\d{2})"


def line_day(src_path) -> "F.Column":
    return F.regexp_extract(src_path, DAY_PATTERN, 1)


def with_day(lines: DataFrame) -> DataFrame:
    day = line_day(F.col("src_path"))
    return lines.withColumn("day", F.when(day != "", day))


# --- the operational, resumable job ----------------------------------------------------

class DailyReplay:
    """Day-by-day ingest and analytics with one commit per day and resume after a stop.

    A day writes a new version of the base table and of each result table.  They count
    only once the day's rows in the commit log, which name these versions, are written:
    the log is one table with one atomic write.  What a stopped day left behind is never
    read, and the day starts again from the versions that the log names.

    A day's versions hold only the rows that the day changes: a student without a new record
    qualifies for the same cohorts with the same values as the day before, and these rows are
    in the tables already.  So a day costs what its own lines cost, however large the tables are.
    A run ends with complete versions of all seven tables.
    """

    DAYS_AHEAD = 8
    LOG_SCHEMA = "day string, table_name string, version int, rows_written long, rows_total long"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = {BASE: IN.base_table(spark, f"{self.root}/{S.BASE_TABLE}"),
                       **AN.result_tables(spark, f"{self.root}/results")}
        self.commits = KeyedTable(spark, f"{self.root}/_commits", ("day", "table_name"), T._parse_datatype_string(self.LOG_SCHEMA))

    def start(self, store: DataFrame, prior: dict[str, DataFrame]) -> None:
        """Commit the tables that the first day begins with, unless an earlier run did."""
        if self.commits.current_version() == 0:
            self._commit({BASE: store, **prior})

    def _commit(self, contents: dict[str, DataFrame]) -> None:
        """Write complete versions of all tables, then the log rows that make them current."""
        with ThreadPoolExecutor(len(contents)) as pool:  # the tables don't depend on each other
            versions = dict(zip(contents, pool.map(lambda name: self.tables[name].commit(contents[name]), contents)))
        self._log(None, versions)

    def _log(self, day: str | None, versions: dict[str, int], written: dict[str, int] | None = None, totals: dict[str, int] | None = None) -> None:
        """Make ``versions`` current: a day's changed rows, or complete tables if ``day`` is None."""
        rows = [(day, name, version, (written or {}).get(name), (totals or {}).get(name)) for name, version in versions.items()]
        # Seven rows a day: the whole log is small.
        self.commits.commit(self.commits.read().union(_small_table(self.spark, rows, self.LOG_SCHEMA)).coalesce(1))

    def _logged_versions(self) -> dict[str, tuple[int, list[int]]]:
        """Per table, the last complete version that counts and the versions with changes since."""
        self.commits.refresh()
        log = self.commits.read().collect()
        whole = {name: max(row.version for row in log if row.table_name == name and row.day is None) for name in self.tables}
        return {name: (last, sorted(row.version for row in log if row.table_name == name and row.version > last)) for name, last in whole.items()}

    def current(self) -> dict[str, DataFrame]:
        """The tables as the last finished day left them."""
        return {name: self.tables[name].read_changed(*versions) for name, versions in self._logged_versions().items()}

    def log(self) -> DataFrame:
        """What each day committed: ``day``, ``table_name``, ``rows_written``, ``rows_total``."""
        return self.commits.read().where("day is not null").select(F.col("day").cast("date").alias("day"), "table_name", "rows_written", "rows_total")

    def finished_days(self) -> set[str]:
        self.commits.refresh()
        return {r.day for r in self.commits.read().where("day is not null").select("day").distinct().collect()}

    def run(self, lines: DataFrame, most_days: int | None = None) -> None:
        """Work off the unfinished days in order, or the first ``most_days`` of them.

        Their lines are parsed once, whatever the number of days; bad ones stay in the quarantine
        folder of the staged table.
        """
        dated, finished = with_day(lines).where(F.col("day").isNotNull()), self.finished_days()
        # One row per distinct day: the schedule is small enough to hold.
        days = sorted({r.day for r in dated.select("day").distinct().collect()} - finished)[:most_days]
        if days:
            staged = with_day(IN.stage_lines(self.spark, dated.where(F.col("day").isin(days)).drop("day"), f"{self.root}/staged"))
            before, records = self.current(), self._daily_records(staged)
            counts, cohorts = _TableCounts(before, records, days[0]), _cohort_rows(records)
            changes = {day: cohorts for day in days}
            if not finished:  # no analytics ran yet, so the first day looks at all students
                first = records.where(F.col("day") == days[0]).select(*AN.ANALYTICS_COLUMNS)
                everyone = one_row_per_id(scan_store(self.tables[BASE].merged(first, before[BASE].select(*AN.ANALYTICS_COLUMNS))))
                changes[days[0]] = _cohort_rows(everyone.withColumn("day", F.lit(days[0])))
            self._run_days(changes, records, counts)
        if any(changes for _, changes in self._logged_versions().values()):
            self._commit(self.current())

    def _daily_records(self, staged: DataFrame) -> DataFrame:
        """Each day's latest record per id, written by day."""
        good = staged.where(~F.col("quarantined")).select("day", *IN.LINE_ORDER, *S.RECORD_COLUMNS)
        latest = latest_per_key(good, ("id", "day"), IN.LINE_ORDER)
        path = f"{self.root}/daily-{uuid.uuid4().hex[:8]}"
        latest.hint("rebalance", "day").write.partitionBy("day").parquet(path)
        return self.spark.read.schema(latest.schema).parquet(path)

    def _run_days(self, cohorts: dict[str, dict[str, DataFrame]], records: DataFrame, counts: "_TableCounts") -> None:
        """Upsert each day's records and the results for the students that they change, and commit all tables, day after day.

        Every table takes its days in order, and a day counts once all tables have it.  A table
        doesn't wait for the others: it may be up to ``DAYS_AHEAD`` days further than the log.
        """
        writers, waiting = {name: ThreadPoolExecutor(1) for name in self.tables}, deque()
        try:
            for day, results in cohorts.items():
                counts.advance(day)
                changed = {name: rows.where(f"day = '{day}'") for name, rows in {BASE: records, **results}.items()}
                changed[S.YEAR_COUNTS_TABLE] = _small_table(self.spark, counts.years(), S.RESULT_SCHEMAS[S.YEAR_COUNTS_TABLE]).coalesce(1)
                versions = {name: writers[name].submit(self.tables[name].commit, rows) for name, rows in changed.items()}
                waiting.append((day, versions, counts.written(), counts.totals()))
                if len(waiting) > self.DAYS_AHEAD:
                    self._log_written(*waiting.popleft())
            while waiting:
                self._log_written(*waiting.popleft())
        finally:
            for writer in writers.values():
                writer.shutdown(cancel_futures=True)

    def _log_written(self, day: str, versions: dict[str, Future], written: dict[str, int], totals: dict[str, int]) -> None:
        """Commit ``day`` as soon as all its tables are written."""
        self._log(day, {name: version.result() for name, version in versions.items()}, written, totals)

    def long_form(self) -> DataFrame:
        """The six result tables as the last finished day left them, in long form."""
        tables = self.current()
        return reduce(DataFrame.unionByName, [AN.long_form(name, tables[name]) for name in S.RESULT_TABLES])


def _small_table(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A few ``rows`` as a table that no Python process has to hand over."""
    fields = (T._parse_datatype_string(schema) if isinstance(schema, str) else schema).fields
    columns = {f.name: pa.array([row[i] for row in rows], to_arrow_type(f.dataType)) for i, f in enumerate(fields)}
    return spark.createDataFrame(pa.table(columns))


def _cohort_rows(students: DataFrame) -> dict[str, DataFrame]:
    """Each cohort's rows as its result table has them, with their ``day``."""
    return {cohort: C.conform(students.where(G.in_cohort(cohort, F.col("gpa"))), T.StructType([*S.RESULT_SCHEMAS[cohort], T.StructField("day", T.StringType())]))
            for cohort in S.COHORTS}


def _groups(year: bool, cohorts: bool) -> "F.Column":
    """The year and the cohorts that a student counts in, as (table_name, year) structs."""
    one = [F.struct(F.lit(S.YEAR_COUNTS_TABLE).alias("table_name"), F.col("year_of_study").alias("year"))] if year else []
    some = [F.when(G.in_cohort(c, F.col("gpa")), F.struct(F.lit(c).alias("table_name"), F.lit(None).cast("int").alias("year"))) for c in S.COHORTS] if cohorts else []
    return F.inline(F.array_compact(F.array(*one, *some)))


class _TableCounts:
    """How many rows the analytics of each day give, and how many the tables have after it.

    One pass over all days finds by how much each day changes these numbers.  Only these
    changes, a few per day and year of study, are held here.
    """

    def __init__(self, before: dict[str, DataFrame], records: DataFrame, first_day: str):
        stored = scan_store(before[BASE].select(*AN.ANALYTICS_COLUMNS))
        # Every stored row counts in its year, but only one row per id in the cohorts.
        old = stored.select("id", _groups(True, False)).unionByName(one_row_per_id(stored).select("id", _groups(False, True)))
        # ``records`` has one row per id and day, so a window holds no more rows than there are days.
        days = Window.partitionBy("id").orderBy("day")
        new = records.select("id", "day", F.lead("day").over(days).alias("until"), "year_of_study", "gpa").select("id", "day", "until", _groups(True, True))
        replaced = old.join(records.groupBy("id").agg(F.min("day").alias("until")), "id", "left").withColumn("day", F.lit(""))
        spans = new.unionByName(replaced)
        members = spans.select("table_name", "year", F.inline(F.array(
            F.struct(F.col("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"))))).where("day is not null")
        # A cohort's table gets a row for each student who is in the cohort after any day, in place of those it has.
        seen = spans.where((F.col("table_name") != S.YEAR_COUNTS_TABLE) & ((F.col("day") != "") | F.col("until").isNull() | (F.col("until") > first_day)))
        entries = seen.groupBy("table_name", "id").agg(F.min(F.greatest("day", F.lit(first_day))).alias("day"))
        held = reduce(DataFrame.unionByName, [before[c].groupBy("id").agg(F.count("*").alias("held")).withColumn("table_name", F.lit(c)) for c in S.COHORTS])
        grown = entries.join(held, ["table_name", "id"], "left").select("table_name", "day", (1 - F.coalesce("held", F.lit(0))).alias("n"))
        sizes = held.select("table_name", F.lit("").alias("day"), F.col("held").alias("n")).unionByName(grown)
        changes = (members.withColumn("kind", F.lit("members"))
                   .unionByName(sizes.withColumn("kind", F.lit("size")), allowMissingColumns=True)
                   .unionByName(records.select("day", F.lit(BASE).alias("table_name"), F.lit(1).alias("n"), F.lit("records").alias("kind")), allowMissingColumns=True))
        self._changes: dict[str, list] = {}
        for row in changes.groupBy("kind", "table_name", "year", "day").agg(F.sum("n").alias("n")).collect():
            self._changes.setdefault(row.day, []).append(row)
        self._counts = {kind: Counter() for kind in ("members", "size", "records")}
        # One row per year of study.
        self._year_rows = Counter(row.year_of_study for row in before[S.YEAR_COUNTS_TABLE].select("year_of_study").collect())
        self.advance("")

    def advance(self, day: str) -> None:
        """Go on to the end of ``day``."""
        self._counts["records"].clear()
        for row in self._changes.get(day, []):
            self._counts[row.kind][row.table_name, row.year] += row.n
        if day:
            self._year_rows.update({year: 1 - self._year_rows[year] for year, _ in self.years()})

    def years(self) -> list[tuple[int, int]]:
        """Each year of study that has students, with their number."""
        return [(year, n) for (name, year), n in self._counts["members"].items() if name == S.YEAR_COUNTS_TABLE and n]

    def written(self) -> dict[str, int]:
        members = {cohort: self._counts["members"][cohort, None] for cohort in S.COHORTS}
        return {BASE: self._counts["records"][BASE, None], **members, S.YEAR_COUNTS_TABLE: len(self.years())}

    def totals(self) -> dict[str, int]:
        sizes = {cohort: self._counts["size"][cohort, None] for cohort in S.COHORTS}
        return {BASE: sum(n for _, n in self.years()), **sizes, S.YEAR_COUNTS_TABLE: self._year_rows.total()}


# --- the same outcome, set-based ---------------------------------------------------------

_VERSION_COLS = ("id", "name", "year_of_study", "gpa")


def replay_outcome(store: DataFrame, typed_lines: DataFrame, all_days: DataFrame,
                   prior_cohorts: DataFrame, prior_years: DataFrame) -> DataFrame:
    """Final six result tables (long form) after replaying every day.

    ``typed_lines`` has ``day``, ``src_path``, ``line_no`` and the typed record
    columns; ``all_days`` one row per replayed day (days whose lines were all bad
    still count: the analytics ran on them).
    """
    prior = long_form_prior(prior_cohorts, prior_years)
    days = all_days.select("day").distinct()
    # The first replayed day, a single value.
    first_day = days.agg(F.min("day")).first()[0]
    if first_day is None:
        return prior

    # Every id's version per day it appears: the latest line of that day.
    daily = latest_per_key(typed_lines.select("day", *IN.LINE_ORDER, *_VERSION_COLS),
                           ("id", "day"), IN.LINE_ORDER)
    # Several steps below read them: they are found once.
    spark, path = daily.sparkSession, new_work_dir(daily.sparkSession, "daily-versions")
    daily.write.parquet(path)
    daily = spark.read.schema(daily.schema).parquet(path)

    # Stored rows, as the analytics read them.
    stored_rows = scan_store(store.select(*_VERSION_COLS))
    stored = one_row_per_id(stored_rows)
    first_seen = daily.groupBy("id").agg(F.min("day").alias("first_seen"))

    # The stored version is evaluated only when some day precedes the id's first appearance.
    stored_eval = (stored.join(first_seen, "id", "left")
                   .where(F.col("first_seen").isNull() | (F.col("first_seen") > F.lit(first_day)))
                   .select(*_VERSION_COLS, F.lit("").alias("day")))
    versions = stored_eval.unionByName(daily.select(*_VERSION_COLS, "day"))

    # Every (cohort, version) a version qualifies for, then the last one per
    # (cohort, id): one shuffle for all five cohorts.
    memberships = versions.select("*", F.explode(F.array(*[
        F.when(G.in_cohort(c, F.col("gpa")), F.lit(c)) for c in S.COHORTS])).alias("cohort")
    ).where(F.col("cohort").isNotNull())
    last = latest_per_key(memberships, ("cohort", "id"), ("day",))
    # Values in each table's declared types, given back in the long layout:
    # the honor list keeps the 32-bit GPA, the others its whole part.
    cohort_rows = last.select(
        F.col("cohort").alias("result_table"),
        F.col("id").cast("int").alias("key"),
        F.col("name").cast("string").alias("name"),
        F.col("year_of_study").cast("int").alias("year_of_study"),
        F.when(F.col("cohort") == "honor_list", F.col("gpa").cast("double"))
         .otherwise(G.truncated_int(F.col("gpa")).cast("double")).alias("gpa"),
        F.lit(None).cast("int").alias("students_count"))

    year_rows = _replayed_year_counts(stored_rows, daily, first_day)

    fresh = cohort_rows.unionByName(year_rows)
    kept = prior.join(fresh.select("result_table", "key"), ["result_table", "key"], "left_anti")
    return fresh.unionByName(kept)


def long_form_prior(prior_cohorts: DataFrame, prior_years: DataFrame) -> DataFrame:
    """An earlier run's six tables, in their declared types, in long form."""
    out = None
    for name, rows in AN.prior_table_rows(prior_cohorts, prior_years).items():
        part = AN.long_form(name, rows)
        out = part if out is None else out.unionByName(part)
    return out


def _replayed_year_counts(stored_rows: DataFrame, daily: DataFrame, first_day: str) -> DataFrame:
    """Per-year count of the last replayed day each year had students (long form)."""
    # Per-day changes: each new version adds one row in its year and removes the
    # rows of the version it replaces (the stored rows for an id's first day).
    # ``daily`` has at most one row per id and day, so this window's partitions
    # are bounded by the number of days, even for a placeholder id.
    by_id = Window.partitionBy("id").orderBy("day")
    chained = daily.select("id", "day", "year_of_study").withColumn(
        "prev_year", F.lag("year_of_study").over(by_id)).withColumn(
        "is_first", F.row_number().over(by_id) == 1)
    added = chained.select("day", "year_of_study", F.lit(1).alias("d"))
    removed_later = (chained.where(~F.col("is_first"))
                     .select("day", F.col("prev_year").alias("year_of_study"), F.lit(-1).alias("d")))
    firsts = chained.where(F.col("is_first")).select("id", "day")
    removed_stored = (stored_rows.select("id", "year_of_study").join(firsts, "id")
                      .select("day", "year_of_study", F.lit(-1).alias("d")))
    changes = (added.unionByName(removed_later).unionByName(removed_stored)
               .groupBy("year_of_study", "day").agg(F.sum("d").alias("delta")))
    initial = stored_rows.groupBy("year_of_study").agg(F.count(F.lit(1)).alias("delta")).withColumn(
        "day", F.lit(""))
    # Running count per year over its change days (one row per year and change day).
    steps = changes.unionByName(initial.select("year_of_study", "day", "delta"))
    per_year = Window.partitionBy("year_of_study").orderBy("day")
    counted = steps.withColumn("count", F.sum("delta").over(per_year)).withColumn(
        "next_day", F.lead("day").over(per_year))
    # An interval [day, next_day) counts when the analytics ran inside it.  Every
    # change day is a replayed day; the stored state before the first change only
    # counts when some replayed day precedes that change.
    evaluated = counted.where(
        (F.col("day") != "") | F.col("next_day").isNull() | (F.lit(first_day) < F.col("next_day")))
    last = latest_per_key(evaluated.where(F.col("count") > 0).select("year_of_study", "day", "count"),
                          ("year_of_study",), ("day",))
    rows = last.select("year_of_study", F.col("count").cast("int").alias("students_count"))
    return AN.long_form(S.YEAR_COUNTS_TABLE, rows)
