from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException

from panelwright.llm.frames import stored


def test_concurrent_and_failed_writes_preserve_spark_conf(spark):
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor(6) as pool:
        counts = list(
            pool.map(
                lambda size: stored(spark.range(size).distinct()).count(), range(18)
            )
        )
    with pytest.raises(PySparkException):
        stored(spark.range(1).selectExpr("1 DIV id"))
    changed_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if original_conf.get(key, "false") != value
    }
    assert counts == list(range(18)) and not changed_conf
