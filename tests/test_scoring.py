"""Tests for scores, explanations, requests and upserts against a brute-force reference scorer."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest

from lapsewise.ml.saved_model import NoSavedModelError, SavedModel
from lapsewise.ml.trees import Ensemble, Node, top_contributions
from lapsewise.plans.evaluation.jobs import saved_model_metrics
from lapsewise.plans.plain_sql import build_plain_sql
from lapsewise.plans.scoring import jobs
from lapsewise.plans.tables import TableResolver
from lapsewise.scoring import requests as request_scoring
from lapsewise.scoring.payloads import read_payload
from lapsewise.scoring.requests import score_payload_requests
from lapsewise.scoring.score_table import SCORE_TABLE
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming.jobs import Pace, stream_score_upsert
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    make_df,
    make_source,
    read_table,
    run_sql,
)

NO_SCORE = dict.fromkeys(
    ["calibrated_churn_probability", "model_version", "top_contributing_features"]
)


def random_tree(rng, tree_id, feature_names, max_depth):
    """Generate a random tree that splits repeatedly on a small set of features."""
    nodes = []

    def build_subtree(cover, remaining_depth):
        node_id = len(nodes)
        nodes.append(Node(tree_id, node_id, cover, leaf_value=rng.uniform(-1, 1)))
        if remaining_depth and cover > 1 and rng.random() < 0.9:
            yes_cover = rng.randrange(1, cover)
            children = build_subtree(yes_cover, remaining_depth - 1), build_subtree(
                cover - yes_cover, remaining_depth - 1
            )
            nodes[node_id] = Node(
                tree_id,
                node_id,
                cover,
                rng.choice(feature_names),
                rng.randrange(5),
                *children,
            )
        return node_id

    build_subtree(10_000, max_depth)
    return nodes


@pytest.fixture(scope="module")
def model(source):
    """Return the live model, keeping only trees with few enough inputs to brute-force every row."""
    live_model = max(
        read_table(source, "saved_models").to_pylist(),
        key=lambda row: row["model_version"],
    )
    inputs_by_tree = {}
    for node in live_model["nodes"]:
        inputs_by_tree.setdefault(node["tree"], set()).add(node["input_name"])
    selected_trees = sorted(
        inputs_by_tree, key=lambda tree_id: abs(len(inputs_by_tree[tree_id]) - 9)
    )[:6]
    return {
        **live_model,
        "nodes": [
            node for node in live_model["nodes"] if node["tree"] in selected_trees
        ],
    }


@pytest.fixture(scope="module")
def site(spark, source, model, tmp_path_factory):
    """Create a warehouse with stored features, plus the model, existing scores, requests and scenarios."""
    folder = tmp_path_factory.mktemp("site")
    tables_to_copy = (
        "model_predictions",
        "predict_requests",
        "risk_scenarios",
        "feature_labels",
    )
    make_source(
        folder,
        saved_models=[model],
        **{table: read_table(source, table) for table in tables_to_copy},
    )
    requested_msnos = [None, "busy", "BUSY", "busy ", "case", "never paid"] + [
        "busy"
    ] * 300
    make_source(
        folder,
        predict_requests=[
            {"request_id": i, "msno": msno} for i, msno in enumerate(requested_msnos)
        ]
        * 2,
    )
    Warehouse(spark, str(folder)).write(
        "feature_table", TableResolver(spark, source)["feature_table"]
    )
    return str(folder)


@pytest.fixture(scope="module")
def fresh(source, model):
    features = run_sql(build_plain_sql("feature_table"), source).to_pylist()
    return {
        (row["msno"], row["cutoff_date"]): brute_force.compute_score(model, row)
        for row in features
    }


def make_score_table(scores):
    rows = [
        {**score, "msno": msno, "cutoff_date": cutoff}
        for (msno, cutoff), score in scores.items()
    ]
    return make_arrow_table("model_predictions", rows)


def upserted(source_dir, new_scores, keys):
    existing_scores = {
        (row["msno"], row["cutoff_date"]): row
        for row in read_table(source_dir, "model_predictions").to_pylist()
    }
    return make_score_table(existing_scores | {key: new_scores[key] for key in keys})


def resolve_request_keys(source_dir, scores):
    latest_cutoffs = dict(sorted(scores))
    return {
        (row["request_id"], row["msno"]): (
            row["msno"],
            row["cutoff_date"] or latest_cutoffs.get(row["msno"]),
        )
        for row in read_table(source_dir, "predict_requests").to_pylist()
        if row["features"] is None
    }


@pytest.mark.parametrize("n_rows", [3, 200])
def test_contributions_are_exact_shapley_values(n_rows):
    rng = random.Random(n_rows)
    feature_names = list("abcdefgh")
    nodes = [
        node
        for tree_id, depth in enumerate([0, 1, 4, 7])
        for node in random_tree(rng, tree_id, feature_names[:7], depth)
    ]
    inputs = np.array(
        [[rng.randrange(5) for _ in range(n_rows)] for _ in feature_names], float
    )
    ensemble = Ensemble(feature_names, nodes, 0.5)
    margins = ensemble.margins(inputs)
    contributions = ensemble.contributions(inputs)
    for row in range(n_rows):
        leaf_sum, expected = brute_force.compute_shapley_values(
            [node._asdict() for node in nodes], dict(zip(feature_names, inputs[:, row]))
        )
        assert margins[row] == pytest.approx(0.5 + leaf_sum, abs=1e-12)
        assert contributions[:, row] == pytest.approx(
            list(expected.values()), abs=1e-12
        )


def test_decision_path_supports_any_number_of_features():
    """A leaf with value 1 sits below 70 splits. For a row that reaches it, all features contribute equally."""
    feature_names = [f"x{level}" for level in range(70)]
    cover = [2 ** (70 - level) for level in range(71)]
    nodes = [
        Node(0, level, cover[level], name, 1.0, level + 1, 100 + level)
        for level, name in enumerate(feature_names)
    ]
    nodes += [
        Node(0, 70, 1, leaf_value=1.0),
        *(
            Node(0, 100 + level, cover[level + 1], leaf_value=0.0)
            for level in range(70)
        ),
    ]
    inputs = np.zeros((70, 2))
    ensemble = Ensemble(feature_names, nodes, 0.0)
    inputs[69, 1] = 1
    assert ensemble.margins(inputs).tolist() == [1, 0]
    contributions = ensemble.contributions(inputs)
    assert contributions[:, 0] == pytest.approx(np.full(70, 1 / 70))
    assert contributions[69, 1] < 0 and contributions[:, 1].sum() == pytest.approx(
        0, abs=1e-12
    )


def test_contribution_ties_are_broken_by_position():
    positions, values = top_contributions(
        np.array([[0.0], [-0.3], [0.1 + 0.2], [0.0]]), 3
    )
    assert positions.tolist() == [[1, 2, 0]] and values[0, 0] == -0.3


def test_full_live_model_contributions_match_brute_force(spark, source):
    live_model = max(
        read_table(source, "saved_models").to_pylist(),
        key=lambda row: row["model_version"],
    )
    features = run_sql(
        f"{build_plain_sql('feature_table')} ORDER BY msno, cutoff_date", source
    )
    actual_rows = sorted(jobs.saved_model_contributions(spark, source).collect())
    assert len(actual_rows) == 3 * len(features)
    for position in (0, len(features) - 1):
        (row,) = features.slice(position, 1).to_pylist()
        _, expected = brute_force.compute_shapley_values(
            live_model["nodes"], brute_force.encode_features(live_model, row)
        )
        top_inputs = sorted(expected, key=lambda name: -abs(expected[name]))[:3]
        for rank, (name, actual) in enumerate(
            zip(top_inputs, actual_rows[3 * position :]), 1
        ):
            assert tuple(actual) == (
                row["msno"],
                row["cutoff_date"],
                rank,
                name,
                pytest.approx(expected[name]),
            )


def test_scoring_without_saved_model_raises(spark, tmp_path):
    for folder in (
        make_source(tmp_path, risk_scenarios=[]),
        make_source(tmp_path / "b", saved_models=[]),
    ):
        with pytest.raises(NoSavedModelError):
            jobs.load_live_model(TableResolver(spark, folder))


def test_full_refresh_overwrites_existing_scores(spark, site, fresh, target):
    jobs.predictions_full_refresh(spark, site, target)
    assert_same_rows(
        jobs.predictions_full_refresh(spark, site, target), make_score_table(fresh)
    )


def test_daily_job_upserts_one_date_idempotently(spark, site, fresh):
    dates = sorted(cutoff for _, cutoff in fresh)
    most_common_date = max(dates, key=dates.count)
    assert_same_rows(
        jobs.daily_batch_score(spark, site),
        upserted(site, fresh, [k for k in fresh if k[1] == most_common_date]),
    )


def test_daily_job_returns_row_count_and_skips_write_for_empty_date(
    spark, site, fresh, target
):
    assert jobs.score_day(spark, site, target) == 0
    assert Warehouse(spark, target).tables() == {}
    daily_keys = [key for key in fresh if key[1] == day("2016-12-15")]
    assert jobs.score_day(spark, site, target, "2016-12-15") == len(daily_keys) > 0
    assert_same_rows(
        Warehouse(spark, target).read(SCORE_TABLE), upserted(site, fresh, daily_keys)
    )


def test_upsert_preserves_other_partitions_and_date_filter_prunes_them(
    spark, site, target
):
    warehouse = Warehouse(spark, target)
    existing_rows = [
        {"msno": "a", "cutoff_date": f"2016-12-{day_of_month}"}
        for day_of_month in (14, 15, 16)
    ]
    files_before = set(
        warehouse.write(
            SCORE_TABLE, make_df(spark, SCORE_TABLE, existing_rows)
        ).inputFiles()
    )
    jobs.score_day(spark, site, target, "2016-12-15")
    changed_files = files_before ^ set(warehouse.read(SCORE_TABLE).inputFiles())
    assert changed_files and all(
        "cutoff_date=2016-12-15" in path for path in changed_files
    )
    plan = (
        warehouse.read(SCORE_TABLE)
        .filter("cutoff_date > '2016-12-15'")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "PartitionFilters: [isnotnull(cutoff_date" in plan.toString()


def test_daily_job_creates_score_table_if_missing(spark, site, model, fresh, tmp_path):
    warehouse = Warehouse(spark, make_source(tmp_path, saved_models=[model]))
    warehouse.write(
        "feature_table", Warehouse(spark, site).read("feature_table", ["2016-12-01"])
    )
    jobs.score_day(spark, warehouse.root, warehouse.root, "2016-12-15")
    daily_scores = {
        key: score for key, score in fresh.items() if key[1] == day("2016-12-15")
    }
    assert_same_rows(warehouse.read(SCORE_TABLE), make_score_table(daily_scores))


def test_invalid_date_is_rejected_before_data_access():
    with pytest.raises(ValueError):
        jobs.score_day(None, "nowhere", "nowhere", "2017-02-30")
    with pytest.raises(ValueError):
        jobs.score_subscriber(None, "nowhere", "a", "2017-02-30")


def test_scores_single_subscriber_by_id(spark, site, fresh):
    first_key, *_, latest_key = sorted(key for key in fresh if key[0] == "busy")
    for requested_date, key in ((None, latest_key), (str(first_key[1]), first_key)):
        actual_df = jobs.score_subscriber(spark, site, "busy", requested_date)
        assert_same_rows(
            actual_df,
            pa.Table.from_pylist(
                [{"msno": "busy", "status": "ok", "cutoff_date": key[1], **fresh[key]}]
            ),
        )
    assert jobs.score_subscriber(spark, site, "BUSY").collect() == [
        ("BUSY", "not_found", None, None, None, None)
    ]


def test_every_saved_model_is_evaluated_on_test_period(
    spark, source, site, model, tmp_path
):
    older_model = {**model, "model_version": "older", "calibration_slope": -1.0}
    folder = make_source(tmp_path, saved_models=[model, older_model])
    Warehouse(spark, folder).write(
        "feature_table", TableResolver(spark, site)["feature_table"]
    )
    holdout_filter = (
        "churn IS NOT NULL AND cutoff_date BETWEEN '2017-01-01' AND '2017-02-28'"
    )
    rows = run_sql(
        f"FROM ({build_plain_sql('feature_table')}) WHERE {holdout_filter}", source
    ).to_pylist()
    churn = np.array([row["churn"] for row in rows])
    for saved_model, actual in zip(
        (older_model, model),
        sorted(saved_model_metrics(spark, folder).collect()),
        strict=True,
    ):
        risk = np.array(
            [
                brute_force.compute_score(saved_model, row)[
                    "calibrated_churn_probability"
                ]
                for row in rows
            ]
        )
        metrics = brute_force.average_precision(churn, risk), np.mean(
            (risk - churn) ** 2
        )
        assert tuple(actual) == pytest.approx(
            (
                saved_model["model_version"],
                saved_model is model,
                len(rows),
                churn.sum(),
                *metrics,
            )
        )


def test_interrupted_backfill_completes_on_restart(
    spark, site, fresh, target, monkeypatch
):
    period = {"first_day": "2017-01-20", "last_day": "2017-02-10"}
    uninterrupted_df = jobs.score_backfill(spark, site, **period)

    def upsert_then_interrupt(*args):
        monkeypatch.undo()
        jobs.upsert_scores(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(jobs, "upsert_scores", upsert_then_interrupt)
    with pytest.raises(KeyboardInterrupt):
        jobs.score_backfill(spark, site, target, **period)
    assert_same_rows(
        jobs.score_backfill(spark, site, target, **period), uninterrupted_df
    )
    backfill_keys = [
        key for key in fresh if day("2017-01-20") <= key[1] <= day("2017-02-10")
    ]
    assert_same_rows(
        Warehouse(spark, target).read(SCORE_TABLE), upserted(site, fresh, backfill_keys)
    )


def test_scores_requests_by_subscriber_id(spark, site, fresh, like_a_cluster):
    expected = [
        (
            {
                "request_id": request_id,
                "msno": msno,
                "status": "ok",
                "cutoff_date": key[1],
                **fresh[key],
            }
            if key in fresh
            else {
                "request_id": request_id,
                "msno": msno,
                "status": "not_found",
                "cutoff_date": None,
                **NO_SCORE,
            }
        )
        for (request_id, msno), key in resolve_request_keys(site, fresh).items()
    ]
    assert_same_rows(
        jobs.member_request_scoring(spark, site), pa.Table.from_pylist(expected)
    )


def test_stream_upserts_scores_for_requested_snapshots(spark, site, fresh, target):
    expected = upserted(
        site, fresh, fresh.keys() & set(resolve_request_keys(site, fresh).values())
    )
    assert_same_rows(
        stream_score_upsert(spark, site, target, Pace(files_per_batch=1)), expected
    )
    assert_same_rows(stream_score_upsert(spark, site, target), expected)


def test_scores_requests_with_feature_payloads(spark, source, model):
    required_features = sorted(
        {spec["feature"] for spec in model["inputs"]} - {"gender"}
    )
    valid_json = json.dumps(dict.fromkeys(required_features, 2))

    def append_fields(extra_fields):
        return f"{valid_json[:-1]}, {extra_fields}}}"

    # Synthetic payloads covering malformed input and edge cases.
    payloads = [
        valid_json,
        f" \n{valid_json}\t",
        valid_json[:-1],
        f"[{valid_json}]",
        "",
        "null",
        "7",
        '"text"',
        "{}",
        valid_json.replace('"', "'"),
    ]
    payloads += [
        valid_json + suffix
        for suffix in (" x", "]", "}", "],[", f",{valid_json}", ',"k":1', valid_json)
    ]
    payloads += [
        valid_json.replace('"bd"', '"BD"'),
        f'{{"nested": {valid_json}}}',
        valid_json.replace('"bd": 2', '"bd": "2", "bd": 50'),
    ]
    payloads += [
        append_fields(f'"bd": {value}') for value in ('"2"', "[]", "{}", "null", "true")
    ]
    payloads += [
        append_fields(f'"bd": {number}') for number in ("1e2", "-0.5", "02", "9" * 50)
    ]
    payloads += [
        append_fields(f'"gender": {value}')
        for value in ('"male"', '""', "null", "5", '["male"]')
    ]
    payloads += map(
        append_fields,
        ['"is_auto_renew": false', '"city": null', '"extra": {"bd": "x", "bd": []}'],
    )
    payloads += [
        row["features"]
        for row in read_table(source, "predict_requests").to_pylist()
        if row["features"]
    ]

    def build_expected_response(text):
        try:
            payload = json.loads(text)
        except ValueError:
            payload = None
        if not isinstance(payload, dict):
            return {"status": "invalid_json", "missing_features": None, **NO_SCORE}
        if missing_features := [key for key in required_features if key not in payload]:
            return {
                "status": "missing_feature",
                "missing_features": ",".join(missing_features),
                **NO_SCORE,
            }
        if any(
            isinstance(payload[key], str | list | dict) for key in required_features
        ):
            return {"status": "bad_value", "missing_features": None, **NO_SCORE}
        return {
            "status": "ok",
            "missing_features": None,
            **brute_force.compute_score(model, payload),
        }

    requests_df = make_df(
        spark,
        "predict_requests",
        [{"request_id": i, "features": t} for i, t in enumerate(payloads)] * 2,
    )
    expected = pa.Table.from_pylist(
        [
            {"request_id": i, **build_expected_response(text)}
            for i, text in enumerate(payloads)
        ]
    )
    saved_model = SavedModel.live(make_df(spark, "saved_models", [model]))
    assert_same_rows(score_payload_requests(requests_df, saved_model), expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        # Synthetic edge-case payloads.
        (
            '{"bd": 1e999, "city": 4.0}',
            {"status": "ok", "bd": float("inf"), "city": "4"},
        ),
        (
            '{"bd": false, "city": true, "gender": "\\ud800"}',
            {"status": "ok", "bd": 0, "city": "1", "gender": "?"},
        ),
        ('{"bd": 1, "city": 1, "bd": {"a": 1, "a": 2}}', {"status": "bad_value"}),
        ('{"bd": NaN, "city": 1}', {"status": "invalid_json"}),
        (
            '{"gender": []}',
            {"status": "missing_feature", "missing_features": "bd,city"},
        ),
    ],
)
def test_parses_single_payload(text, expected):
    assert (
        read_payload(text, {"city": "string", "bd": "double", "gender": "string"})
        == expected
    )


def test_typical_payloads_are_parsed_without_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(
        request_scoring, "read_payload", lambda *_: {"status": "python"}
    )
    # Synthetic payloads.
    payloads = [
        '{"bd": 1e999, "city": 4.0}',
        '{"bd": false, "city": true, "gender": "4.0"}',
        '{"bd": null, "city": 0.5}',
    ]
    payloads += ["{}", "[]", '{"bd": "1", "city": 1}', '{"bd": 1, "bd": 2}']
    requests_df = make_df(
        spark,
        "predict_requests",
        [{"request_id": i, "features": text} for i, text in enumerate(payloads)],
    )
    rows = sorted(
        request_scoring.read_payloads(
            requests_df, {"bd": "double", "city": "string", "gender": "string"}
        ).collect()
    )
    assert [row.status for row in rows] == [
        "ok",
        "ok",
        "ok",
        "missing_feature",
        "invalid_json",
        "bad_value",
        "python",
    ]
    assert [row[3:] for row in rows[:3]] == [
        (float("inf"), "4", None),
        (0, "1", "4.0"),
        (None, "0.5", None),
    ]


def test_scenario_scores_and_explanations(spark, site, model):
    def build_expected_row(scenario):
        seconds = {
            f"total_secs_{n}d": scenario[f"hours_{n}d"] * 3600 for n in (7, 30, 90)
        }
        features = {
            **scenario,
            **seconds,
            "city": 10,
            "registered_via": 3,
            "payment_method_id": 4,
        }
        features["discount"] = (
            scenario["plan_list_price"] - scenario["actual_amount_paid"]
        )
        features["tenure_since_registration_days"] = (
            scenario["tenure_months"] * 3044 // 100
        )
        features["bd_is_valid"] = 0 < scenario["bd"] < 100
        features["gender"] = (
            None if scenario["gender"] == "unknown" else scenario["gender"]
        )
        if scenario["missing_activity_flag"]:
            features["days_since_last_activity"] = None
        if scenario["hours_30d"] > 0:
            features["activity_ratio_7d_to_30d_avg"] = (
                seconds["total_secs_7d"] / 7
            ) / (seconds["total_secs_30d"] / 30)
        else:
            features["share_plays_98_5plus_30d"] = features[
                "share_plays_below25_30d"
            ] = None
        score = brute_force.compute_score(model, features)
        risk = score["calibrated_churn_probability"]
        amount_paid = scenario["actual_amount_paid"]
        plan_days = scenario["payment_plan_days"]
        return {
            "scenario_id": scenario["scenario_id"],
            **score,
            "risk_tier": "High" if risk >= 0.7 else "Medium" if risk >= 0.3 else "Low",
            "revenue_at_risk": (
                risk * float(amount_paid) * 30 / plan_days
                if amount_paid > 0 and plan_days > 0
                else None
            ),
        }

    expected = [
        build_expected_row(scenario)
        for scenario in read_table(site, "risk_scenarios").to_pylist()
    ]
    assert_same_rows(jobs.scenario_scoring(spark, site), pa.Table.from_pylist(expected))

    captions = {
        row["feature"]: row["caption"]
        for row in read_table(site, "feature_labels").to_pylist()
    }
    expected_contributions = {
        row["scenario_id"]: row["top_contributing_features"].split(", ")
        for row in expected
    }
    explanations = jobs.scenario_explanations(spark, site).collect()
    assert len(explanations) == 3 * len(expected)
    for row in explanations:
        assert (
            expected_contributions[row.scenario_id][row.entry_no - 1]
            == f"{row.input_name}:{row.contribution:+.3f}"
        )
        assert row.caption == captions.get(row.feature, row.feature.replace("_", " "))
