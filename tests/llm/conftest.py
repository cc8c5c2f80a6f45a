import pytest

from quoteloom.llm import relational


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code path used for large corpora."""
    monkeypatch.setattr(relational, "BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
