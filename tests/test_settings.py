"""Tests for settings files and for rules not covered by the report tests."""

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from acreline.settings import DEFAULTS, Settings
from acreline.settings.budget import TitleRequirementRule, Policy
from acreline.settings.overrides import apply_overrides
from tests.support.compare import values


def test_json_file_overrides_only_specified_settings(tmp_path):
    policy = {
        "name": "Lean",
        "key_suffix": "-Lean",
        "rules": [{"level": 3, "from_acres": 2.5, "tiers": [1]}],
    }
    overrides = {
        "as_of": "2024-01-31",
        "reviews": {"til": {"review_lead": {"days": 90}}},
        "budget": {"policies": [policy]},
    }
    (tmp_path / "rules.json").write_text(json.dumps(overrides))
    settings = Settings.from_json(tmp_path / "rules.json")
    assert settings.as_of == datetime(2024, 1, 31)
    assert (
        settings.reviews.til.review_lead.days,
        settings.reviews.til.target_lead.days,
    ) == (90, 60)
    assert settings.budget.policies == (
        Policy(
            "Lean", "-Lean", (TitleRequirementRule(3, (1,), from_acres=Decimal("2.5")),)
        ),
    )
    assert settings.staff == DEFAULTS.staff


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"reviews": {"yearend": "2024-12-31"}}, "no setting named yearend"),
        ({"as_of": "2024-01-01T00:00+02:00"}, "no time zone"),
        ({"orders": {"payment_days": "45"}}, "int"),
        ({"orders": {"unrelated_types": "Coal Title"}}, "list"),
        ({"funding": {"yearly_limit": "plenty"}}, "number"),
        ({"budget": {"policies": []}}, "at least one policy"),
        ({"budget": {"policies": [{"name": "Lean"}]}}, "key_suffix"),
    ],
)
def test_rejects_invalid_overrides(changes, message):
    with pytest.raises(ValueError, match=message):
        apply_overrides(DEFAULTS, changes)
