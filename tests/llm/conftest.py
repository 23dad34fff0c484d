import pytest

from martkit.llm.common import ship_package


@pytest.fixture(autouse=True)
def workers_know_the_package(spark):
    ship_package(spark)
