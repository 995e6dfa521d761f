import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from documents import frame, odd_rows


@pytest.fixture(scope="session")
def odd(spark):
    """Rows with everything that can be missing, repeated or extreme."""
    return frame(spark, odd_rows()).repartition(3).cache()


@pytest.fixture(scope="session")
def none(spark):
    return frame(spark, [])
