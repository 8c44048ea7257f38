import pytest


@pytest.fixture(autouse=True)
def salt_early(monkeypatch):
    """Lower the salting threshold so that small test groups count as hot keys and exercise the salted code path."""
    monkeypatch.setattr("docloom.llm.frames.ROWS_PER_SALT", 20)
