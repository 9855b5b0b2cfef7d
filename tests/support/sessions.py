"""SparkSession configuration for tests."""

from linkloom.session import get_local_session


def create_test_session(extra_conf=None):
    """Create a local SparkSession tuned for many small jobs.

    The session uses a non-UTC time zone to expose code that depends on the session time zone.
    """
    return get_local_session(
        4,
        {
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC"
            ),
            "spark.sql.session.timeZone": "Asia/Kolkata",
            **(extra_conf or {}),
        },
    )
