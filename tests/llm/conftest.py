import pytest

from daybook import runtime


@pytest.fixture
def staged_labels(tmp_path, monkeypatch):
    """Redirect the shared folder to ``tmp_path`` and return a function that lists the staged tables' labels."""
    monkeypatch.setattr(runtime, "shared_folder", lambda spark: str(tmp_path))
    return lambda: sorted(
        path.name.rpartition("-")[0] for path in (tmp_path / "daybook").iterdir()
    )
