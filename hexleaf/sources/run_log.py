"""Pipeline run log, with one JSON line per stage execution."""

import json
import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hexleaf.config import MANUAL_RUN_ID, Interval
from hexleaf.files import Folder
from hexleaf.functions.expressions import derive_columns, literal
from hexleaf.functions.times import year_month
from hexleaf.operators.ordering import with_running_totals

# A line ID is this offset plus its timestamp in nanoseconds. The offset avoids collisions with IDs in imported logs.
_FIRST_LINE_ID = 2**62
_LINE_DATE_EXPR = (
    f"date_from_unix_date(int((line_id - {_FIRST_LINE_ID}) div {86_400 * 10**9}))"
)
LOG_MONTH_EXPR = (
    f"if(line_id >= {_FIRST_LINE_ID}, {year_month(_LINE_DATE_EXPR)}, 'imported')"
)


@dataclass(frozen=True)
class RunLog:
    """Append-only log. Each entry is a separate immutable file, since object stores do not support appends.

    Files are partitioned by month and run, and named by timestamp, which determines line order.
    """

    spark: SparkSession
    path: str
    run_id: str = MANUAL_RUN_ID

    def record(self, stage: str, seconds: float, status: str, **counters) -> None:
        line = json.dumps(
            {**self._stamp(stage, seconds), "status": status, **counters}, default=str
        )
        self._folder.add_text(f"{self._new_name()}.jsonl", line + "\n")

    def record_each(self, stage: str, entries: DataFrame) -> None:
        """Log one line per row, for decisions made in bulk. Each row supplies its own status and counters."""
        metadata_expr = ", ".join(
            f"{literal(value)} AS {key}"
            for key, value in self._stamp(stage, 0.0).items()
        )
        lines_df = derive_columns(
            entries.selectExpr(f"to_json(struct({metadata_expr}, *)) AS line"),
            lane="pmod(hash(line), 1024)",
        )
        numbered_df = with_running_totals(
            lines_df, [], "lane", ["lane", "line"], line_no="1"
        )
        output_df = numbered_df.selectExpr(
            """concat('{"line_no":', line_no, ',', substring(line, 2))"""
        )
        output_df.write.text(f"{self.path}/{self._new_name()}")

    @contextmanager
    def stage(self, name: str, interval: Interval | None = None) -> Iterator[dict]:
        """Time a stage and log it with any fields added to the yielded entry. Exceptions are logged and re-raised."""
        entry = {"status": "ok", **(interval._asdict() if interval else {})}
        start_time = time.monotonic()
        try:
            yield entry
        except BaseException as error:
            entry.update(status="error", detail=f"{type(error).__name__}: {error}")
            raise
        finally:
            self.record(name, time.monotonic() - start_time, **entry)

    def last_entries(self) -> dict[str, dict]:
        """Return the latest entry for each stage of this run."""
        names = self._folder.find(f"*/{self._run_folder}/*.jsonl")
        entries = (json.loads(self._folder.read_text(name)) for name in names)
        return {entry["stage"]: entry for entry in entries}

    def months(self) -> list[str]:
        return self._folder.find("[0-9]*-[0-9][0-9]")

    def lines(self, months: Collection[str] | None = None) -> DataFrame:
        """Read (line_id, line_text) for every run in the given months (all by default). IDs increase over time."""
        paths = [
            f"{self.path}/{month}"
            for month in (self.months() if months is None else months)
        ]
        timestamp_expr = "bigint(regexp_extract(_metadata.file_path, '/run-[0-9a-f]{24}/([0-9]+)-[^/]+(/[^/]+)?$', 1))"
        line_no_expr = """try_cast(regexp_extract(value, '^[{]"line_no":([0-9]+),', 1) AS bigint)"""
        return self.spark.read.text(paths, recursiveFileLookup=True).selectExpr(
            f"{_FIRST_LINE_ID} + {timestamp_expr} + coalesce({line_no_expr}, 0) AS line_id",
            "value AS line_text",
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _run_folder(self) -> str:
        """Folder name derived from a hash of the run ID, since run IDs often contain colons and slashes."""
        return "run-" + sha256(self.run_id.encode()).hexdigest()[:24]

    def _new_name(self) -> str:
        now_ns = time.time_ns()
        return f"{datetime.fromtimestamp(now_ns // 10**9, UTC):%Y-%m}/{self._run_folder}/{now_ns}-{uuid4().hex[:8]}"

    def _stamp(self, stage: str, seconds: float) -> dict:
        end_time = datetime.now(UTC).replace(microsecond=0).isoformat()
        return {
            "ts": end_time,
            "run_id": self.run_id,
            "stage": stage,
            "seconds": round(seconds, 1),
        }
