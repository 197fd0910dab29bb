"""Size-checked broadcasts, and the plans used beyond their bounds."""

from licita import sinks
from licita.operators import pages as P
from licita.operators.keys import bounded_broadcast
from tests.compare import spark_rows


def _hinted(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_bounded_broadcast_checks_the_size(spark):
    small = spark.range(10)
    assert _hinted(bounded_broadcast(small, 10))
    assert not _hinted(bounded_broadcast(small, 9))


def test_repeated_pages_beyond_the_bound(spark, odd):
    pages = spark.read.parquet(f"{odd}/notice_pages.parquet")
    within = P.distinct_pages(pages)
    beyond = P.distinct_pages(pages, max_broadcast_ids=0)  # every repeated id is over the bound
    assert spark_rows(within) == spark_rows(beyond)
    assert within.count() == pages.select("page_id").distinct().count()


def test_work_root_follows_the_session(spark):
    assert sinks.work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
