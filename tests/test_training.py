"""Tests for the training jobs, and for learners against exact solutions and holdout accuracy."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from lapsewise.ml.saved_model import next_version
from lapsewise.plans.scoring.jobs import saved_model_scores
from lapsewise.plans.warehouse.jobs import warehouse_bootstrap, warehouse_build
from lapsewise.scoring.scorer import with_prediction


@pytest.mark.parametrize(
    "live",
    [
        "trees_v4_sigmoid",
        "boosted_v00009_sigmoid",
        "boosted_v99999_sigmoid",
        "x_boosted_v00001_z",
    ],
)
def test_next_version_sorts_after_live_version(live):
    assert f"{next_version(live)}_isotonic" > live
