"""The metric interface for one call at a time, as an assistant or a notebook uses it."""

from __future__ import annotations

import functools
import inspect
import json
import time
import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise.metrics import answers, views
from lapsewise.metrics.call_log import ARGUMENT_TYPES, LOG_COLUMNS, append_entries
from lapsewise.metrics.catalogue import (
    MONTHLY_METRICS,
    VALIDATION_MESSAGES,
    TOOLS,
    with_validation_status,
)
from lapsewise.metrics.freshness import freshness_summary
from lapsewise.sources.schemas import SCHEMAS
from lapsewise.sources.warehouse import Warehouse

DateLike = date | str
ToolResult = dict[str, Any]


class RefusedCallError(ValueError):
    """The caller asked for something that the interface does not offer; ``status`` says what."""

    def __init__(self, status: str):
        super().__init__(VALIDATION_MESSAGES[status])
        self.status = status


@dataclass(frozen=True)
class TraceEntry:
    """The record of one call, successful or not."""

    call_id: int
    tool: str
    arguments: dict[str, Any]
    status: str
    row_count: int
    error: str | None
    duration_s: float
    logged_at: datetime


def _tool(method: Callable[..., ToolResult]) -> Callable[..., ToolResult]:
    """Refuse and log, like any other bad call, one whose arguments do not even fit the method."""

    @functools.wraps(method)
    def guarded(service: MetricService, /, *values: Any, **named: Any) -> ToolResult:
        n_entries = len(service.trace)
        try:
            return method(service, *values, **named)
        except TypeError:
            if len(service.trace) > n_entries:
                raise
        given = (
            dict(zip(list(inspect.signature(method).parameters)[1:], values)) | named
        )
        return service.submit(method.__name__, given, is_complete=False)

    return guarded


class MetricService:
    """The four tools. They read only the approved views; periods include both ends.

    ``publish_views`` runs before the first valid call is answered, unless the views are already in ``spark``. Every
    call is appended to ``trace`` and, given a ``warehouse``, to its stored log, so that each figure can be traced back.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse | None = None,
        publish_views: Callable[[], Any] = lambda: None,
    ):
        self._spark = spark
        self._warehouse = warehouse
        self._publish_views = functools.cache(publish_views)
        self.trace: list[TraceEntry] = []

    def call(self, tool: str, arguments: Mapping[str, Any]) -> ToolResult:
        """Call a tool by name, as a program that chooses among the tools does."""
        return (
            getattr(self, tool)(**arguments)
            if tool in TOOLS
            else self.submit(tool, arguments)
        )

    @_tool
    def query_metrics(
        self,
        metric: str,
        period_start: DateLike,
        period_end: DateLike,
        segment_column: str | None = None,
        segment_value: str | int | None = None,
    ) -> ToolResult:
        """Return a monthly metric by month and in total, or the mean of a row metric in a segment."""
        group = _build_group_arguments(
            period_start, period_end, segment_column, segment_value
        )
        return self.submit("query_metrics", {"metric": metric, **group})

    @_tool
    def compare_segments(
        self,
        metric: str,
        a_period: tuple[DateLike, DateLike],
        b_period: tuple[DateLike, DateLike],
        a_segment: tuple[str | None, str | int | None] = (None, None),
        b_segment: tuple[str | None, str | int | None] = (None, None),
    ) -> ToolResult:
        """Compare a row metric between two groups, each a period and optionally a (column, value) segment."""
        second = {
            f"b_{name}": value
            for name, value in _build_group_arguments(*b_period, *b_segment).items()
        }
        return self.submit(
            "compare_segments",
            {
                "metric": metric,
                **_build_group_arguments(*a_period, *a_segment),
                **second,
            },
        )

    @_tool
    def get_prediction_summary(
        self,
        period_start: DateLike,
        period_end: DateLike,
        segment_column: str | None = None,
        segment_value: str | int | None = None,
    ) -> ToolResult:
        """Return a cohort's risk distribution, its revenue at risk and the inputs that most often drive it."""
        return self.submit(
            "get_prediction_summary",
            _build_group_arguments(
                period_start, period_end, segment_column, segment_value
            ),
        )

    @_tool
    def check_freshness(self) -> ToolResult:
        """Return how recent and how complete the activity and snapshot data are."""
        return self.submit("check_freshness", {})

    def submit(
        self,
        tool: str,
        arguments: Mapping[str, Any],
        call_id: int | None = None,
        is_complete: bool = True,
    ) -> ToolResult:
        """Validate, answer and log one call, whose arguments are named as in the table ``metric_calls``."""
        started = time.perf_counter()
        status = "ok"
        row_count = 0
        error = None
        call_id = uuid.uuid4().int >> 65 if call_id is None else call_id
        typed = _coerce_arguments(arguments)
        try:
            # As a one-row table, a single call shares all its logic with the batched ones.
            call = self._frame(
                SCHEMAS["metric_calls"], {"call_id": call_id, "tool": tool, **typed}
            )
            verdict = with_validation_status(call).first().status
            if verdict == "ok" and not (is_complete and len(typed) == len(arguments)):
                verdict = "bad_arguments"
            if verdict != "ok":
                raise RefusedCallError(verdict)
            self._publish_views()
            result, row_count = self._answer(tool, typed, call)
            return result
        except BaseException as failure:
            status = (
                failure.status if isinstance(failure, RefusedCallError) else "failed"
            )
            error = str(failure) or type(failure).__name__
            raise
        finally:
            outcome = (
                status,
                row_count,
                error,
                time.perf_counter() - started,
                datetime.now(timezone.utc),
            )
            self._record(TraceEntry(call_id, tool, dict(arguments), *outcome))

    def _answer(
        self, tool: str, arguments: Mapping[str, Any], call: DataFrame
    ) -> tuple[ToolResult, int]:
        """Return a valid call's answer and the number of rows behind it."""
        if tool == "check_freshness":
            freshness = self._spark.table(views.ACTIVITY_FRESHNESS)
            result = _single_row_as_dict(
                freshness_summary(freshness, self._spark.table(views.SEGMENT_SNAPSHOT))
            )
            return result, result["n_customers"]
        if tool == "get_prediction_summary":
            snapshots = self._view(views.PREDICTION_SUMMARY, arguments)
            result = _single_row_as_dict(answers.prediction_summaries(call, snapshots))
            drivers = (
                answers.prediction_drivers(call, snapshots).drop("call_id").collect()
            )
            return {
                **result,
                "top_drivers": [row.asDict() for row in sorted(drivers)],
            }, result["n"]
        if tool == "compare_segments":
            result = _single_row_as_dict(
                answers.comparison_answers(
                    call, self._view(views.SEGMENT_SNAPSHOT, arguments)
                )
            )
            if (status := result.pop("status")) != "ok":
                raise RefusedCallError(status)
            return result, result["n_a"] + result["n_b"]
        if arguments["metric"] in MONTHLY_METRICS:
            rows = answers.monthly_metric_answers(
                call, self._spark.table(views.MONTHLY_METRICS)
            ).collect()
            by_month = dict(
                sorted((str(row.month), row.metric_value) for row in rows if row.month)
            )
            return {
                "metric": arguments["metric"],
                "by_month": by_month,
                "total": rows[0].total,
            }, len(by_month)
        result = _single_row_as_dict(
            answers.segment_metric_answers(
                call, self._view(views.SEGMENT_SNAPSHOT, arguments)
            )
        )
        return result, result["n"]

    def _record(self, entry: TraceEntry) -> None:
        self.trace.append(entry)
        if self._warehouse:
            row = {
                **vars(entry),
                **_coerce_arguments(entry.arguments),
                "arguments": json.dumps(entry.arguments, default=str),
            }
            append_entries(self._warehouse, self._frame(LOG_COLUMNS, row))

    def _frame(self, columns: Mapping[str, str], row: Mapping[str, Any]) -> DataFrame:
        schema = StructType.fromDDL(
            ", ".join(f"{name} {kind}" for name, kind in columns.items())
        )
        return self._spark.createDataFrame(
            pa.Table.from_pylist([row], to_arrow_schema(schema)), schema
        )

    def _view(self, name: str, arguments: Mapping[str, Any]) -> DataFrame:
        """Read only the asked periods of a view; unlike a join condition, this filter reaches the scan."""
        first, second = (
            col("cutoff_date").between(
                arguments.get(f"{group}period_start"),
                arguments.get(f"{group}period_end"),
            )
            for group in ("", "b_")
        )
        return self._spark.table(name).where(first | second)


def _coerce_arguments(arguments: Mapping[str, Any]) -> dict[str, Any]:
    """Return the arguments as their columns hold them, without those that are unknown or malformed."""
    typed = {}
    for name in arguments.keys() & ARGUMENT_TYPES:
        convert = date.fromisoformat if ARGUMENT_TYPES[name] == "date" else str
        with suppress(ValueError):
            typed[name] = (
                None if arguments[name] is None else convert(str(arguments[name]))
            )
    return typed


def _build_group_arguments(
    first: DateLike, last: DateLike, column: str | None, value: str | int | None
) -> dict[str, Any]:
    return {
        "period_start": first,
        "period_end": last,
        "segment_column": column,
        "segment_value": value,
    }


def _single_row_as_dict(answer: DataFrame) -> ToolResult:
    (row,) = answer.drop("call_id").collect()
    return row.asDict()
