"""Batch scoring of requests that either identify a subscriber or supply features as a JSON payload."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    lit,
    map_keys,
    rint,
    schema_of_variant,
    sha2,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from lapsewise.ml.saved_model import SavedModel
from lapsewise.operators.summaries import union_all
from lapsewise.scoring import payloads
from lapsewise.scoring.payloads import OPTIONAL_FEATURES, read_payload
from lapsewise.scoring.scorer import SCORE_COLUMNS, compute_scores
from lapsewise.session import materialize, register_pickle_by_value, repartition_by_keys
from lapsewise.sources.schemas import SNAPSHOT_KEY

register_pickle_by_value(payloads)

# Salt the join key to avoid skew when many requests target the same subscriber.
REQUEST_SALT_BUCKETS = 256


def get_requested_snapshots(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Return the distinct feature rows referenced by subscriber requests."""
    request_keys = (
        requests.where("features IS NULL")
        .select(struct(*SNAPSHOT_KEY).alias("ask"))
        .distinct()
    )
    return _join_features(request_keys, features).drop("ask").distinct()


def score_member_requests(
    requests: DataFrame, features: DataFrame, model: SavedModel
) -> DataFrame:
    """Score each requested snapshot, defaulting to the subscriber's latest if the request has no cutoff date."""
    salted_requests = (
        requests.where("features IS NULL")
        .select("request_id", *SNAPSHOT_KEY)
        .distinct()
        .selectExpr(
            "request_id",
            "struct(msno, cutoff_date) AS ask",
            f"pmod(xxhash64(request_id), {REQUEST_SALT_BUCKETS}) AS salt",
        )
    )
    matched_features = _join_features(
        salted_requests.select("ask", "salt").distinct(), features
    )
    scores = compute_scores(matched_features, model, "ask", "salt", "cutoff_date")
    return salted_requests.join(scores, ["ask", "salt"], "left").selectExpr(
        "request_id",
        "ask.msno",
        "IF(cutoff_date IS NULL, 'not_found', 'ok') AS status",
        "cutoff_date",
        *SCORE_COLUMNS,
    )


def score_payload_requests(requests: DataFrame, model: SavedModel) -> DataFrame:
    """Validate each request's JSON feature payload, and score those that are complete and correctly typed."""
    feature_types = {
        model_input.feature: "double" if model_input.category is None else "string"
        for model_input in model.inputs
    }
    payload_requests = (
        requests.where("features IS NOT NULL")
        .select("request_id", "features")
        .distinct()
    )
    validated = materialize(
        read_payloads(
            repartition_by_keys(payload_requests, "request_id"), feature_types
        )
    )
    status_columns = ("request_id", "status", "missing_features")
    rejected = validated.where("status != 'ok'").select(*status_columns)
    return union_all(
        [
            compute_scores(validated.where("status = 'ok'"), model, *status_columns),
            rejected,
        ]
    )


def read_payloads(requests: DataFrame, feature_types: Mapping[str, str]) -> DataFrame:
    """Return ``request_id``, ``status``, ``missing_features`` and each feature, as ``read_payload`` defines them.

    Payloads are parsed natively in Spark where possible. Spark's parser also rejects valid JSON with duplicate
    keys, so rejected payloads, and only those, fall back to a Python UDF.
    """
    # The parser ignores content after the first value. Detect it with a sentinel that the payload cannot contain.
    sentinel = sha2("features", 256)
    wrapped = try_parse_json(
        concat(lit("["), "features", lit(',"'), sentinel, lit('"]'))
    )
    parsed = requests.withColumn("wrapped", explode(array(wrapped)))
    is_parsed = try_variant_get("wrapped", "$[1]", "string").eqNullSafe(sentinel)
    payload = try_variant_get("wrapped", "$[0]", "map<string, variant>").alias(
        "payload"
    )
    native_results = (
        parsed.where(is_parsed)
        .select("request_id", payload)
        .select("request_id", *_parse_payload_columns(feature_types))
    )

    result_schema = native_results.drop("request_id").schema.toNullable()
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def parse_batch(json_strings: pa.Array) -> pa.Array:
        return pa.array(
            [read_payload(text, feature_types) for text in json_strings.to_pylist()],
            arrow_type,
        )

    fallback_results = parsed.where(~is_parsed).select(
        "request_id", parse_batch("features").alias("read")
    )
    return native_results.unionByName(fallback_results.select("request_id", "read.*"))


def _parse_payload_columns(feature_types: Mapping[str, str]) -> list[Column]:
    """Build expressions that validate and cast ``payload``, a map of variants that is null for non-object JSON."""
    payload = col("payload")
    required = lit(sorted(feature_types.keys() - OPTIONAL_FEATURES)).cast(
        "array<string>"
    )
    missing = array_except(required, map_keys(payload))

    def is_non_numeric(value: Column) -> Column:
        return schema_of_variant(value).rlike("^(STRING|ARRAY|OBJECT)")

    def cast_feature(feature: str, data_type: str) -> Column:
        value = payload[feature]
        number = value.try_cast("double")
        if data_type == "double":
            return number
        is_integer = ~is_non_numeric(value) & (number == rint(number))
        return coalesce(
            when(is_integer, number.try_cast("long").cast("string")),
            value.try_cast("string"),
        )

    status = (
        when(payload.isNull(), "invalid_json")
        .when(size(missing) > 0, "missing_feature")
        .when(
            exists(required, lambda feature: is_non_numeric(payload[feature])),
            "bad_value",
        )
        .otherwise("ok")
    )
    return [
        status.alias("status"),
        when(size(missing) > 0, array_join(missing, ",")).alias("missing_features"),
        *(
            cast_feature(feature, data_type).alias(feature)
            for feature, data_type in feature_types.items()
        ),
    ]


def _join_features(request_keys: DataFrame, features: DataFrame) -> DataFrame:
    """Join each ``ask`` key (account, cutoff date) to its feature row. A null date matches the latest row."""
    latest_cutoff = F.max("cutoff_date").over(Window.partitionBy("msno"))
    lookup_keys = request_keys.selectExpr(
        "ask.msno AS account", "ask.cutoff_date AS wanted_date"
    ).distinct()
    # Using the date as a join condition rather than a join key keeps the wide feature rows partitioned by account,
    # so only the requested rows are shuffled afterwards.
    join_condition = expr(
        "msno = account AND IF(wanted_date IS NULL, is_latest, cutoff_date = wanted_date)"
    )
    return (
        features.withColumn("is_latest", col("cutoff_date") == latest_cutoff)
        .join(lookup_keys, join_condition, "semi")
        .selectExpr(
            "*",
            "explode(IF(is_latest, array(cutoff_date, NULL), array(cutoff_date))) AS asked_date",
        )
        .selectExpr(
            "* EXCEPT (is_latest, asked_date)",
            "struct(msno, asked_date AS cutoff_date) AS ask",
        )
        .join(request_keys, "ask")
    )
