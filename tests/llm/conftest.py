from __future__ import annotations

import re

import pytest
from pyspark.cloudpickle import Pickler


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    """Fail on any task that would need the library to be installed on the executors."""

    def checked_reducer_override(pickler, obj, original=Pickler.reducer_override):
        module = getattr(obj, "__module__", None) or ""
        assert not re.match(
            r"starwright\.(?!llm)", module
        ), f"a task would import {module}"
        return original(pickler, obj)

    monkeypatch.setattr(Pickler, "reducer_override", checked_reducer_override)
