"""Table lookup by name, and the builders that derive tables from the pipeline's inputs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future
from contextlib import AbstractContextManager, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewise.metrics.freshness import activity_freshness
from lapsewise.operators import exposure, features, lifecycle, marts, staging
from lapsewise.operators.accounts import (
    AccountFilter,
    account_filter_from_df,
    filter_transactions,
)
from lapsewise.session import job_threads, materialize
from lapsewise.sources.inputs import has_input, read_input
from lapsewise.sources.layouts import list_month_partitions
from lapsewise.sources.warehouse import Warehouse

# In dependency order.
TABLE_BUILDERS: dict[str, Callable[[TableResolver], DataFrame]] = {
    "customer_dimension": lambda t: staging.customer_dimension(t["members"]),
    "distinct_transactions": lambda t: staging.distinct_transactions(
        t["payment_transactions"]
    ),
    # Duplicates cannot change a day's effective transaction, so the fact table skips the deduplication shuffle.
    "transaction_fact": lambda t: staging.transaction_fact(t["payment_transactions"]),
    "activity_fact": lambda t: t["user_logs"],
    "activity_days": lambda t: features.activity_days(t["activity_fact"]),
    "membership_spells": lambda t: lifecycle.membership_spells(t["transaction_fact"]),
    "snapshot_labels": lambda t: lifecycle.snapshot_labels(t["transaction_fact"]),
    "feature_table": lambda t: features.feature_table(
        t["snapshot_labels"],
        t["transaction_fact"],
        t["activity_days"],
        t["customer_dimension"],
    ),
    "member_snapshots": lambda t: features.member_snapshots(
        t["snapshot_labels"], t["customer_dimension"]
    ),
    "monthly_metrics": lambda t: marts.monthly_metrics(
        t["membership_spells"], t["snapshot_labels"]
    ),
    "cohort_retention": lambda t: marts.cohort_retention(
        t["snapshot_labels"], t["customer_dimension"]
    ),
    "cohort_heatmap": lambda t: marts.cohort_heatmap(
        t["membership_spells"],
        t["customer_dimension"],
        lifecycle.observation_end_date(t["transaction_fact"]),
    ),
    "retention_curve": lambda t: marts.retention_curve(t["member_snapshots"]),
    "risk_exposure": lambda t: exposure.with_exposure(
        t["feature_table"], t["model_predictions"]
    ),
    "snapshot_exposure": lambda t: exposure.with_exposure(
        t["member_snapshots"], t["model_predictions"]
    ),
    "latest_exposure": lambda t: exposure.with_exposure(
        exposure.get_latest_snapshots(t["member_snapshots"]), t["model_predictions"]
    ),
    "current_risk": lambda t: exposure.current_risk(t["latest_exposure"]),
    "activity_freshness": lambda t: activity_freshness(
        t["customer_dimension"], t["activity_fact"]
    ),
}

# Many jobs need only a subset of a table, which is much cheaper to derive, mainly because it avoids scanning
# the logs. If the superset table is already materialized, lookups return it instead.
SUPERSET_TABLES = {
    "member_snapshots": "feature_table",
    "snapshot_exposure": "risk_exposure",
    "latest_exposure": "risk_exposure",
}


class TableResolver:
    """Resolves table names against ``source``, a directory of input tables or a warehouse.

    Stored tables are read, and all other models are derived. Inputs missing from a warehouse are read from
    the source it was built from.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self._warehouse = Warehouse(spark, source)
        self._manifest = self._warehouse.manifest()
        self._stored = set(self._manifest.tables)
        self._defined: dict[str, DataFrame] = {}
        self._computed: dict[str, Future[DataFrame]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if self._is_computed(SUPERSET_TABLES.get(name)):
            return self[SUPERSET_TABLES[name]]
        if name in self._computed:
            return self._computed[name].result()
        if name not in self._defined:
            is_derived = name in TABLE_BUILDERS and name not in self._stored
            self._defined[name] = self.derive(name) if is_derived else self.read(name)
        return self._defined[name]

    def read(self, name: str, declared: bool = True) -> DataFrame:
        """Read a stored or input table. If ``declared`` is false, use the files' schema instead of the declared one."""
        if name in self._stored:
            return self._warehouse.read(name)
        if (input_dir := self.folder_of(name)) != self._warehouse.root:
            return TableResolver(self.spark, input_dir).read(name, declared)
        return read_input(self.spark, input_dir, name, declared)

    def folder_of(self, name: str) -> str:
        """Return the landing directory for an input table's files."""
        if self._manifest.source and not has_input(
            self.spark, self._warehouse.root, name
        ):
            return self._manifest.source
        return self._warehouse.root

    def use(self, name: str, df: DataFrame) -> None:
        """Override a table with ``df`` for all subsequently derived tables."""
        self._defined[name] = df

    def derive(self, name: str) -> DataFrame:
        """Build a table's DataFrame from its upstream tables, even if it is already stored."""
        return TABLE_BUILDERS[name](self)

    @contextmanager
    def computing(
        self, names: Collection[str], persist: Callable[[str, DataFrame], DataFrame]
    ) -> Iterator[None]:
        """Rebuild the given models in the background, calling ``persist`` to write each and return the result.

        Subsequent lookups block until the table is written, so each model starts as soon as its dependencies
        are ready. On exit, wait for all models and raise if any failed.
        """

        def compute(name: str) -> DataFrame:
            return persist(name, self.derive(name))

        with job_threads(self.spark, len(TABLE_BUILDERS)) as submit:
            for name in TABLE_BUILDERS:
                if name in names:
                    self._computed[name] = submit(compute, name)
            yield
            for name in names:
                self._computed[name].result()

    def sharing(self, *names: str) -> AbstractContextManager[None]:
        """Checkpoint models that will be read multiple times, unless they are already materialized."""
        to_materialize = [
            name
            for name in names
            if not self._is_computed(name, SUPERSET_TABLES.get(name))
        ]
        return self.computing(to_materialize, lambda _, df: materialize(df))

    def shared(self, name: str) -> DataFrame:
        """Return a single model, materialized for reuse."""
        with self.sharing(name):
            return self[name]

    def gathered_days(self) -> DataFrame:
        """Return ``activity_days`` for jobs that only use it to collect each account's history."""
        if self._is_computed("activity_days"):
            return self["activity_days"]
        return features.partitioned_activity_days(self["activity_fact"])

    def features_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return feature rows for an inclusive cutoff date range, without reading or computing those outside it."""
        in_range = col("cutoff_date").between(start_date, end_date)
        if "feature_table" in self._stored:
            return self._warehouse.read(
                "feature_table", list_month_partitions(start_date, end_date)
            ).filter(in_range)
        cache_key = f"feature_table from {start_date} to {end_date}"
        if cache_key not in self._defined:
            snapshots = materialize(self["snapshot_labels"].filter(in_range))
            self._defined[cache_key] = materialize(
                self._features(
                    account_filter_from_df(snapshots), snapshots, logged_before=end_date
                )
            )
        return self._defined[cache_key]

    def features_of(self, account_filter: AccountFilter) -> DataFrame:
        """Return feature rows for the selected accounts, without computing features for any others."""
        return (
            account_filter(self["feature_table"])
            if self._is_computed("feature_table")
            else self._features(account_filter)
        )

    def _features(
        self,
        account_filter: AccountFilter,
        snapshots: DataFrame | None = None,
        logged_before: date | None = None,
    ) -> DataFrame:
        """Build features, filtering each input before aggregation. Only the observation end date uses all accounts."""
        has_fact = self._is_computed("transaction_fact")
        transactions = self["transaction_fact" if has_fact else "payment_transactions"]
        filtered_transactions = filter_transactions(transactions, account_filter)
        fact = (
            filtered_transactions
            if has_fact
            else staging.transaction_fact(filtered_transactions)
        )
        if snapshots is None:
            snapshots = lifecycle.snapshot_labels(
                fact, lifecycle.observation_end_date(transactions)
            )
        if self._is_computed("activity_days"):
            daily_activity = account_filter(self["activity_days"])
        else:
            daily_activity = features.activity_days(
                self["activity_fact"], account_filter
            )
        if logged_before:
            daily_activity = daily_activity.filter(col("day") < logged_before)
        return features.feature_table(
            snapshots, fact, daily_activity, account_filter(self["customer_dimension"])
        )

    def _is_computed(self, *names: str | None) -> bool:
        return any(name in self._stored or name in self._computed for name in names)
