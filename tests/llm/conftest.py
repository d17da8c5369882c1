import pytest
from hypothesis import settings

from lapsecast.llm.piece_model import resolve_tokenizer_file
from lapsecast.llm.queries import PIECE_MODEL
from tests.support import session_settings

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def piece_model():
    return resolve_tokenizer_file(PIECE_MODEL)


@pytest.fixture
def as_if_huge(spark, as_if_large, monkeypatch):
    """Disable all broadcasts and use tiny Arrow batches to exercise batch boundaries."""
    monkeypatch.setattr("lapsecast.operators.small.MAX_BROADCAST_ROWS", -1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
