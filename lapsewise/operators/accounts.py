"""Account filters for large tables and daily log aggregation per account."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, pmod

from lapsewise.session import materialize, repartition_by_keys, estimate_num_partitions

AccountFilter = Callable[[DataFrame], DataFrame]

# Maximum number of account IDs in a pushed-down IN filter, which lets Parquet skip data for other accounts.
MOST_NAMED_ACCOUNTS = 200

# Raw logs are shuffled by account with ``period`` as a salt, spreading a hot account over up to this many partitions.
N_PERIODS = 16
PERIOD_DAYS = 48

# Salt columns for logs and transactions, respectively.
PERIOD_COLUMNS = ("period", "payment_period")

# Approximate maximum number of (account, period) join keys in each task's hash table.
KEYS_PER_TASK = 500_000

# Fraction of logs sampled to detect hot accounts. Affects partitioning only, never the aggregated results.
PROBE_FRACTION = 0.01


def account_filter_from_ids(names: Collection[str]) -> AccountFilter:
    """Return a filter that keeps rows for the given account IDs."""
    return lambda df: df.filter(col("msno").isin(*names))


def account_filter_from_df(selected_df: DataFrame) -> AccountFilter:
    """Return a filter for the accounts in ``selected_df``: an IN predicate for small sets, otherwise a semi join."""
    accounts_df = materialize(selected_df.select("msno").dropna().distinct())
    account_ids = [row.msno for row in accounts_df.take(MOST_NAMED_ACCOUNTS + 1)]
    if len(account_ids) <= MOST_NAMED_ACCOUNTS:
        return account_filter_from_ids(account_ids)

    def semi_join_accounts(df: DataFrame) -> DataFrame:
        salt_col = next(
            (column for column in PERIOD_COLUMNS if column in df.columns), None
        )
        if salt_col is None:
            return df.join(accounts_df, "msno", "semi")
        salted_accounts_df = accounts_df.withColumn(
            salt_col, explode(lit(list(range(N_PERIODS))))
        )
        n_partitions = max(
            estimate_num_partitions(df),
            math.ceil(accounts_df.count() * N_PERIODS / KEYS_PER_TASK),
        )
        # A shuffle hash join streams the large side. A sort-merge join would sort it first, including unmatched rows.
        keys_df = repartition_by_keys(
            salted_accounts_df, "msno", salt_col, tasks=n_partitions
        ).hint("shuffle_hash")
        return df.join(keys_df, ["msno", salt_col], "semi")

    return semi_join_accounts


def filter_transactions(
    transactions_df: DataFrame, account_filter: AccountFilter
) -> DataFrame:
    """Filter transactions by account, salting the join key to avoid co-locating each account's rows yet.

    Joining on the account alone would make downstream windows reuse the join's partitions. Adaptive query execution
    sizes those for a single sort rather than many, and one partition would receive all raw rows of a hot account.
    """
    salted_df = transactions_df.withColumn(
        "payment_period", pmod(F.hash("transaction_date"), lit(N_PERIODS))
    )
    return account_filter(salted_df).select(*transactions_df.columns)


def sum_by_account_day(
    logs_df: DataFrame,
    exprs: Mapping[str, str],
    account_filter: AccountFilter | None = None,
) -> DataFrame:
    """Sum the named SQL expressions by ``msno`` and ``log_date``, applying ``account_filter`` if provided.

    Most accounts have about one row per day, so map-side aggregation would fill each scan task's memory while barely
    reducing the shuffle. Output is sorted by account within partitions: account IDs make up over half of its bytes,
    and runs of repeated IDs compress very well in the next shuffle or file write.
    """
    df = logs_df.withColumn(
        "period", expr(f"int(pmod(unix_date(log_date) DIV {PERIOD_DAYS}, {N_PERIODS}))")
    )
    return (
        (
            account_filter(df)
            if account_filter
            else repartition_by_keys(
                df, "msno", "period", tasks=estimate_num_partitions(df)
            )
        )
        .groupBy("msno", "log_date", "period")
        .agg(*(expr(f"sum({sql}) AS {name}") for name, sql in exprs.items()))
        .drop("period")
        .sortWithinPartitions("msno", "log_date")
    )


def sum_by_account_day_partitioned(
    logs_df: DataFrame, exprs: Mapping[str, str]
) -> DataFrame:
    """Return the same rows as ``sum_by_account_day``, partitioned by account, shuffling most logs only once.

    Only the top N accounts are pre-aggregated by period, where N is the partition count; no other account can exceed
    one partition's share of the logs. This saves a shuffle at the cost of a second scan and sampling the account IDs.
    """
    n_partitions = estimate_num_partitions(logs_df)
    sample_counts_df = (
        logs_df.select("msno")
        .dropna()
        .sample(PROBE_FRACTION, seed=0)
        .groupBy("msno")
        .count()
    )
    hot_account_ids = [
        row.msno
        for row in sample_counts_df.orderBy(desc("count"), "msno").take(n_partitions)
    ]
    is_hot = col("msno").isin(hot_account_ids).eqNullSafe(True)
    non_hot_df = logs_df.filter(~is_hot).selectExpr(
        "msno", "log_date", *(f"{sql} AS {name}" for name, sql in exprs.items())
    )
    return (
        repartition_by_keys(
            non_hot_df.unionByName(sum_by_account_day(logs_df.filter(is_hot), exprs)),
            "msno",
            tasks=n_partitions,
        )
        .groupBy("msno", "log_date")
        .agg(*(F.sum(name).alias(name) for name in exprs))
    )
