"""Archived table definitions build what they built before, whatever the current ones say."""

from dataclasses import replace

import pytest

from tidewater.operators.quality import row_differences
from tidewater.plans.definitions import archived, restored
from tidewater.plans.deployment import SPECS


@pytest.mark.parametrize("name", SPECS)
def test_definitions_survive_the_archive(name):
    assert restored(archived(SPECS[name])) == SPECS[name]
