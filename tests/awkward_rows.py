"""Synthetic edge-case data: nulls, duplicates, ties, boundary dates, unusual strings and one high-volume account."""

from __future__ import annotations

import random
from datetime import timedelta

from tests.support import day, listening, member, make_purchase

HIGH_VOLUME_ACCOUNT = "busy"
NO_ACTIVITY_ACCOUNT = "3"
ACCOUNTS = [
    HIGH_VOLUME_ACCOUNT,
    'Ünï, "quoted"',
    " padded ",
    "CASE",
    "case",
    "\U0001f3b5",
    "Ａ",
    *map(str, range(25)),
]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)
    transactions = [
        row
        for account in [*ACCOUNTS, "no member"]
        for row in _make_transaction_history(rng, account)
    ]
    expiries = sorted(
        {
            (t["msno"], t["membership_expire_date"])
            for t in transactions
            if t["membership_expire_date"]
        }
    )
    return {
        "members": [
            _make_member(rng, account) for account in [*ACCOUNTS, "never paid"]
        ],
        "payment_transactions": transactions + rng.sample(transactions, 40),
        "user_logs": [
            row
            for key in expiries
            if key[0] != NO_ACTIVITY_ACCOUNT
            for row in _make_logs(rng, *key)
        ],
        "billing_cycles": [
            {
                "msno": rng.choice([t["msno"]] * 20 + [None]),
                "cycle_start": t["transaction_date"],
                "cycle_expire": t["membership_expire_date"],
            }
            for t in rng.sample(transactions, len(transactions) * 3 // 4)
        ],
        "model_predictions": [
            _make_score(rng, *key) for key in expiries if rng.random() < 0.9
        ],
    }


def _make_member(rng: random.Random, account: str) -> dict:
    return member(
        account,
        rng.choice(["2015-01-31", "2016-02-29", "2016-10-01", "2017-03-31", None]),
        city=rng.choice([1, 2, 999, None]),
        bd=rng.choice([-1, 0, 9, 10, 90, 91, 110, 111, None]),
        gender=rng.choice(["male", "Male", " ", "", "missing", None]),
        registered_via=rng.choice([1, 3, None]),
    )


def _make_transaction_history(rng: random.Random, account: str) -> list[dict]:
    rows = []
    transaction_date = day("2016-05-01") + timedelta(rng.randrange(120))
    while transaction_date <= day("2017-03-31"):
        for _ in range(
            30 if account == HIGH_VOLUME_ACCOUNT else rng.choice([1, 1, 2, 4])
        ):
            days_to_expiry = rng.choice([30] * 8 + [0, -1, -45, 7, 90, None])
            rows.append(
                make_purchase(
                    account,
                    transaction_date,
                    (
                        None
                        if days_to_expiry is None
                        else transaction_date + timedelta(days_to_expiry)
                    ),
                    payment_method_id=rng.choice([3, 3, 41, 42, -(2**31), None]),
                    payment_plan_days=rng.choice([30, 30, 30, 0, 7, 31, 410]),
                    plan_list_price=rng.choice([100, 149.99, None]),
                    actual_amount_paid=rng.choice([100, 100, 0.01, 33.35, 0, -1, None]),
                    is_auto_renew=rng.choice([0, 1, None]),
                    is_cancel=rng.choice([0, 0, 0, 1, 2, None]),
                )
            )
        transaction_date += timedelta(rng.choice([1, 7, 8, 29, 30, 30, 30, 31, 60, 61]))
    return rows


def _make_logs(rng: random.Random, account: str, expiry_date) -> list[dict]:
    day_offsets = rng.choices(
        [-1, 0, 1, 7, 8, 30, 31, 90, 91], k=200 if account == HIGH_VOLUME_ACCOUNT else 3
    )
    return [
        listening(
            account,
            expiry_date - timedelta(offset),
            rng.choice([0, 0.1, 1234.5, -50, None]),
            num_25=rng.choice([0, 3, 2**31 - 1, None]),
            num_100=rng.choice([0, 9, -20, None]),
        )
        for offset in day_offsets
    ]


def _make_score(rng: random.Random, account: str, cutoff_date) -> dict:
    explanations = [
        None,
        "",
        "num__bd:+0.100, num__bd:-0.250, cat__a:b__c:7",
        "truncated, :+1.5, num__discount:, num__x:1e3, num__y:.5,  spaced :-0.000, __:2\n",
    ]
    return {
        "msno": account,
        "cutoff_date": cutoff_date,
        "calibrated_churn_probability": rng.choice(
            [0.0, 0.3, 0.5, 0.7, 0.8999999999999999, 1.0]
        ),
        "model_version": "retired",
        "top_contributing_features": rng.choice(explanations),
    }
