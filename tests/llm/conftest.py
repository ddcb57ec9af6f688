"""Session fixture for testing inputs that exceed the broadcast threshold."""

import pytest

from flatledger import settings


@pytest.fixture
def cramped(huge):
    """Return a session whose broadcast threshold fits a four-word bitmap but no lookup table."""
    huge.conf.set(settings.BROADCAST_BYTES_KEY, "128")
    return huge
