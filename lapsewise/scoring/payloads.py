"""Fallback parser for JSON feature payloads, run on executors for the few that Spark's parser rejects."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

OPTIONAL_FEATURES = ("gender",)


def read_payload(text: str, feature_types: Mapping[str, str]) -> dict[str, Any]:
    """Parse a payload and return its ``status`` and, if valid, each feature cast to its type (double or string)."""
    try:
        payload = json.loads(
            text, parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        payload = None
    if not isinstance(payload, dict):
        return {"status": "invalid_json"}
    required = feature_types.keys() - OPTIONAL_FEATURES
    if missing := required - payload.keys():
        return {
            "status": "missing_feature",
            "missing_features": ",".join(sorted(missing)),
        }
    if any(isinstance(payload[feature], str | list | dict) for feature in required):
        return {"status": "bad_value"}
    values = {
        feature: float(value) if data_type == "double" else _as_category(value)
        for feature, data_type in feature_types.items()
        if (value := payload.get(feature)) is not None
    }
    return {"status": "ok", **values}


def _as_category(value: Any) -> str:
    """Convert a value to a category string. Whole numbers have no decimal point, and booleans become 1 or 0."""
    if isinstance(value, bool | float) and float(value).is_integer():
        return str(int(value))
    # JSON can contain unpaired surrogates, which cannot be encoded as UTF-8.
    return str(value).encode(errors="replace").decode()


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
