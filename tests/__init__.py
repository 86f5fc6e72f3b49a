"""Library test suite. Tests read the generated data directories under ``TEST_DATA_DIR``."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
