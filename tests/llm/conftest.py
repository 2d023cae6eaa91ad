import pytest

from tests.compare import settings


@pytest.fixture(scope="module")
def spark(spark):
    """Yield the shared session with fewer shuffle partitions, since every task here starts a Python worker."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark
