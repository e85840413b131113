import os
import tempfile

import pytest

from cairn import streaming
from cairn.streaming import jobs
from tests.oracle import assert_matches

JOBS = [
    ("product_popularity_stream", jobs.product_popularity_stream),
    ("parcel_sales_monthly_stream", jobs.parcel_sales_monthly_stream),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_final_result_matches_reference_sql(spark, request, folder, name, job):
    base = request.getfixturevalue(folder)
    state = tempfile.mkdtemp(prefix="stream-")
    assert_matches(job(spark, base, state=state), base, streaming.reference_sql(name), tol=1e-9)


def test_restart_and_late_files_do_not_double_count(spark, odd):
    """Rows arrive as several files over two runs; a rerun with nothing new changes nothing."""
    work = tempfile.mkdtemp(prefix="stream-src-")
    table = os.path.join(work, "parcel_sales.parquet")
    sales = spark.read.parquet(os.path.join(odd, "parcel_sales.parquet"))
    parts = sales.randomSplit([1.0, 1.0, 1.0], seed=7)
    parts[0].write.parquet(table)
    state = tempfile.mkdtemp(prefix="stream-state-")

    source = table
    jobs.parcel_sales_monthly_stream(spark, work, state=state)
    # Later arrivals land beside the first files; the stream picks up only the new ones.
    parts[1].write.mode("append").parquet(source)
    parts[2].write.mode("append").parquet(source)
    parts[0].limit(5).write.mode("append").parquet(source)  # exact repeats of earlier rows
    first = jobs.parcel_sales_monthly_stream(spark, work, state=state)
    again = jobs.parcel_sales_monthly_stream(spark, work, state=state)

    import duckdb

    want = duckdb.sql(
        f"SELECT strftime(transactiondate, '%Y-%m') AS month, count(*) AS n, count(DISTINCT parcelid) AS p "
        f"FROM (SELECT DISTINCT * FROM read_parquet('{os.path.join(odd, 'parcel_sales.parquet')}')) GROUP BY 1"
    ).fetchall()
    got = {(r.month, r.sales, r.parcels) for r in first.collect()}
    assert got == {tuple(r) for r in want}
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in first.collect()}


@pytest.mark.parametrize("name,table,job", [(n, n.split("_monthly")[0] if "sales" in n else "order_lines", j) for n, j in JOBS])
def test_many_small_files_share_a_batch(spark, odd, name, table, job):
    work, state = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-state-")
    rows = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
    rows.repartition(6).write.parquet(os.path.join(work, f"{table}.parquet"))
    assert_matches(job(spark, work, state=state), odd, streaming.reference_sql(name), tol=1e-9)
    results = [path for path, folders, _ in os.walk(state) if os.path.basename(path) == "results"]
    assert results and all(len(os.listdir(path)) == 1 for path in results)


def test_state_is_kept_on_disk_unless_the_session_names_a_store(spark, odd):
    state = tempfile.mkdtemp(prefix="stream-state-")
    jobs.product_popularity_stream(spark, odd, state=state)
    with open(os.path.join(state, "checkpoint", "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
