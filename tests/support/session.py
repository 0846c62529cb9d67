"""Spark session setup for the tests."""

from outreach.session import build_session


def create_local_session():
    """Create a small local session that retries failed tasks, as a cluster does.

    The session time zone observes daylight saving time, to verify that no result depends on it.
    """
    return build_session(
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            # Test tables are tiny, so fast JIT compilation and small memory pages cut overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Europe/Brussels",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        }
    )
