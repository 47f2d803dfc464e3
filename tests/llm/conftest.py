import pytest

from feederlake.storage import scratch
from tests.llm.support import get_executed_plan


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the executed plan of every intermediate DataFrame that an operator materializes."""
    plans = []
    original_materialize = scratch.materialize

    def materialize_spy(df, label):
        plans.append(get_executed_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    return plans
