"""Marks for tests that only look at what a job returns; see the ``result`` fixture."""

import pytest

from tests.samples import FORCE_SKEW_CONF

# The fixture with the data folder, and the session's settings.
CASES = {
    "small": ("small_data", {}),
    "medium": ("medium_data", {}),
    "large": ("large_data", {}),
    "odd": ("odd_data", {}),
    "huge": ("odd_data", FORCE_SKEW_CONF),
    "empty": ("empty_data", {}),
}


def for_job(name: str) -> pytest.MarkDecorator:
    """Name the job whose result a test gets."""
    return pytest.mark.parametrize("job", [name])


def parametrize_cases(*cases: str) -> pytest.MarkDecorator:
    """Run a test once for each of these ``CASES``."""
    return pytest.mark.parametrize("case", cases)
