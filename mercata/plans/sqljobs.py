"""Runs a folder of SQL report definitions into their target tables.

A definition is a ``.sql`` file whose leading comment lines name its
``target`` and write ``mode``; the statement refers to input tables as
``{order_lines}``-style placeholders and to the run date as ``:as_of``.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercata import DEFAULT_AS_OF
from mercata.sources.store import MODES, publish
from mercata.sources.tables import DateLike, TableSet, as_date

SQL_FOLDER = os.path.join(os.path.dirname(__file__), "sql")
STATUS_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("rows_written", T.LongType()),
    T.StructField("error", T.StringType())])
_HEADER = re.compile(r"^--\s*(target|mode)\s*:\s*(\S+)\s*$")


@dataclass(frozen=True)
class SqlJob:
    name: str
    sql: str
    target: str
    mode: str = "replace"


def load_sql_jobs(folder: str = SQL_FOLDER) -> list[SqlJob]:
    """Read every ``.sql`` definition of a folder, in name order."""
    jobs = []
    for fname in sorted(os.listdir(folder)):
        if not fname.endswith(".sql"):
            continue
        with open(os.path.join(folder, fname), encoding="utf-8") as fh:
            text = fh.read()
        meta = {}
        for line in text.splitlines():
            m = _HEADER.match(line)
            if m:
                meta[m.group(1)] = m.group(2)
        jobs.append(SqlJob(fname[:-4], text, meta.get("target", fname[:-4]),
                           meta.get("mode", "replace")))
    return jobs


def materialize_sql_jobs(spark: SparkSession, jobs: list[SqlJob], tables: dict[str, DataFrame],
                         store_root: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Run each job into ``<store_root>/<target>`` with its mode; one status row per job.

    Jobs naming an already claimed target are rejected before anything runs.
    A failing job is reported and leaves its target unchanged (its rows are
    never committed); the others still run.
    """
    claimed: set[str] = set()
    plan = []
    for job in jobs:
        if job.target in claimed:
            plan.append((job, "rejected", f"target {job.target} is claimed by another job"))
        elif job.mode not in MODES:
            claimed.add(job.target)
            plan.append((job, "rejected", f"unknown mode {job.mode}"))
        else:
            claimed.add(job.target)
            plan.append((job, None, None))
    run = as_date(as_of)
    status = []
    for job, outcome, reason in plan:
        if outcome:
            status.append((job.name, job.target, outcome, None, reason))
            continue
        try:
            used = {k: v for k, v in tables.items() if "{" + k + "}" in job.sql}
            df = spark.sql(job.sql, args={"as_of": run}, **used)
            rows = publish(df, f"{store_root.rstrip('/')}/{job.target}", job.mode)
            status.append((job.name, job.target, "ok", rows, None))
        except Exception as exc:  # reported per job; the batch goes on
            status.append((job.name, job.target, "failed", None, str(exc)))
    return spark.createDataFrame(status, STATUS_SCHEMA)


def run_materialize_sql_jobs(spark: SparkSession, root: str) -> DataFrame:
    import uuid
    from mercata.session import work_dir
    t = TableSet(spark, root)
    tables = {n: t[n] for n in ("order_lines", "members", "tickets")}
    store = work_dir(spark, f"sql-jobs-{uuid.uuid4().hex}")
    return materialize_sql_jobs(spark, load_sql_jobs(), tables, store, DEFAULT_AS_OF)

