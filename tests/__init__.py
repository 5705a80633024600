"""Test suite for lotbook."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
