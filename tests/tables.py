"""Builds small raw tables for job tests. Every row here is made up for the tests."""
import datetime as dt
import tempfile

from growthframe.sources.tables import RAW_SCHEMAS

UTC = dt.timezone.utc


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def write_tables(spark, root=None, **tables):
    root = root or tempfile.mkdtemp(prefix="gf-tables-")
    for name, rows in tables.items():
        (spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1)
         .write.mode("overwrite").parquet(f"{root}/{name}.parquet"))
    return root


def session(sid, user, start, end=None, channel="organic", device="PC", region="Capital", campaign=None,
            utm=None, pages=1, ingested=None):
    return (sid, user, device, region, channel, campaign, utm, start, end, pages, ingested or start)


def payment(pid, user, paid, amount, status="succeeded", method="card", ingested=None):
    return (pid, user, paid, amount, status, method, ingested or paid)
