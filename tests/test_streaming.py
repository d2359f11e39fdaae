"""Tests that streams converge to the batch result regardless of row order, micro-batch boundaries and restarts."""

from __future__ import annotations

import shutil

import numpy as np
import pytest

from lapsewise.plans.plain_sql import build_plain_sql
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming import jobs, updates
from tests.support import (
    add_file,
    assert_same_rows,
    listening,
    make_purchase,
    read_table,
    run_sql,
)

ONE_FILE_PER_BATCH = jobs.Pace(files_per_batch=1)


def test_late_transactions_merge_and_split_spells(spark, tmp_path, target):
    def ingest_and_get_spells(*transactions):
        add_file(tmp_path, "payment_transactions", transactions)
        rows = sorted(
            jobs.stream_membership_spells(spark, str(tmp_path), target).collect()
        )
        return [
            (row.spell_id, str(row.spell_start), row.n_transactions) for row in rows
        ]

    purchases_with_gap = make_purchase("a", "2016-01-01", "2016-01-31"), make_purchase(
        "a", "2016-04-01", "2016-05-01"
    )
    assert ingest_and_get_spells(*purchases_with_gap) == [
        (1, "2016-01-01", 1),
        (2, "2016-04-01", 1),
    ]
    assert ingest_and_get_spells(make_purchase("a", "2016-02-15", "2016-03-16")) == [
        (1, "2016-01-01", 3)
    ]
    cancellation = make_purchase("a", "2016-02-16", "2016-02-16", is_cancel=1)
    assert ingest_and_get_spells(cancellation) == [
        (1, "2016-01-01", 3),
        (2, "2016-04-01", 1),
    ]

    closed_spell_folder = (
        Warehouse(spark, target).tables()["membership_spells"].folders["2016-02-01"]
    )
    assert ingest_and_get_spells(make_purchase("a", "2016-05-01", None)) == [
        (1, "2016-01-01", 3),
        (2, "2016-04-01", 2),
    ]
    assert (
        Warehouse(spark, target).tables()["membership_spells"].folders["2016-02-01"]
        == closed_spell_folder
    )


@pytest.mark.parametrize("lost", ["_progress", "_manifests"])
def test_daily_activity_raises_checkpoint_mismatch_after_partial_restore(
    spark, tmp_path, target, lost
):
    add_file(tmp_path, "user_logs", [listening("a", "2016-01-01")])
    jobs.stream_daily_activity(spark, str(tmp_path), target)
    restored_dir = shutil.copytree(
        target, tmp_path / "restored", ignore=shutil.ignore_patterns(lost)
    )
    add_file(tmp_path, "user_logs", [listening("a", "2016-01-01")])
    for _ in range(2):
        with pytest.raises(updates.LostProgressError):
            jobs.stream_daily_activity(spark, str(tmp_path), str(restored_dir))
    assert jobs.stream_daily_activity(spark, str(tmp_path), target).first().n_rows == 2


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_daily_activity,
        jobs.stream_distinct_transactions,
        jobs.stream_membership_spells,
    ],
)
def test_empty_source_dir_produces_empty_table(spark, source, tmp_path, target, job):
    for table in ("user_logs", "payment_transactions"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert_same_rows(
        job(spark, str(tmp_path), target),
        run_sql(build_plain_sql(job.__name__), source).slice(0, 0),
    )
