"""Tests for membership spells and churn labels on worked examples, and their incremental refresh."""

from __future__ import annotations

import pyarrow as pa
import pytest

from lapsewise.operators.lifecycle import membership_spells, snapshot_labels
from lapsewise.operators.staging import transaction_fact
from lapsewise.plans.lifecycle.jobs import snapshot_refresh_changes
from tests.support import make_df, make_purchase, read_table

HISTORIES = [
    make_purchase("gap of 30", "2015-01-01", "2015-01-31"),
    make_purchase("gap of 30", "2015-03-02", "2015-04-01"),
    make_purchase("gap of 31", "2015-01-01", "2015-01-31"),
    make_purchase("gap of 31", "2015-03-03", "2015-04-02"),
    make_purchase("cancels and renews", "2015-01-01", "2015-01-31"),
    make_purchase("cancels and renews", "2015-01-31", "2015-01-31", is_cancel=1),
    make_purchase("cancels and renews", "2015-01-31", "2015-03-02"),
    make_purchase("pulled back", "2015-01-01", "2015-01-31"),
    make_purchase("pulled back", "2015-01-30", "2015-03-01"),
    make_purchase("pulled back", "2015-01-31", "2015-01-31", is_cancel=1),
    make_purchase("unknown expiry", "2015-01-01", "2015-02-10"),
    make_purchase("unknown expiry", "2015-01-05", None, is_cancel=None),
    make_purchase("unknown expiry", "2015-02-01", "2015-03-03"),
    make_purchase("just settled", "2015-11-01", "2015-12-01"),
    make_purchase("still open", "2015-11-02", "2015-12-02"),
    make_purchase("latest", "2015-12-31", "2016-01-30"),
]


@pytest.fixture(scope="module")
def fact(spark):
    return transaction_fact(make_df(spark, "payment_transactions", HISTORIES))


@pytest.fixture(scope="module")
def spells(fact):
    return sorted(membership_spells(fact).collect(), key=lambda row: row.spell_id)


@pytest.fixture(scope="module")
def snapshots(fact):
    return snapshot_labels(fact).collect()


@pytest.mark.parametrize(
    ("account", "expected"),
    [
        ("gap of 30", [("2015-01-01", "2015-04-01")]),
        ("gap of 31", [("2015-01-01", "2015-01-31"), ("2015-03-03", "2015-04-02")]),
        ("cancels and renews", [("2015-01-01", "2015-03-02")]),
        ("pulled back", [("2015-01-01", "2015-01-31")]),
        ("unknown expiry", [("2015-01-01", "None"), ("2015-02-01", "2015-03-03")]),
    ],
)
def test_spell_start_and_expiry_dates(spells, account, expected):
    assert [
        (str(s.spell_start), str(s.spell_expire)) for s in spells if s.msno == account
    ] == expected


@pytest.mark.parametrize(
    ("account", "expected"),
    [
        ("gap of 30", {"2015-01-31": 0, "2015-04-01": 1}),
        ("gap of 31", {"2015-01-31": 1, "2015-04-02": 1}),
        ("cancels and renews", {"2015-01-31": 0, "2015-03-02": 1}),
        ("pulled back", {"2015-01-31": 1}),
        ("just settled", {"2015-12-01": 1}),
        ("still open", {"2015-12-02": None}),
    ],
)
def test_churn_labels(snapshots, account, expected):
    assert {
        str(s.cutoff_date): s.churn for s in snapshots if s.msno == account
    } == expected


def test_expiry_can_belong_to_later_spell_than_its_transaction(snapshots):
    (snapshot,) = (
        s
        for s in snapshots
        if s.msno == "unknown expiry" and str(s.cutoff_date) == "2015-02-10"
    )
    assert (snapshot.spell_id, str(snapshot.transaction_date), snapshot.churn) == (
        2,
        "2015-01-01",
        0,
    )


def test_snapshot_uses_latest_transaction_per_expiry_date(snapshots):
    assert [s.is_cancel for s in snapshots if s.msno == "pulled back"] == [1]
