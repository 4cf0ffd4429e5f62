import tempfile
from concurrent.futures import ThreadPoolExecutor

from castellan.session import SHUFFLE_CLEANUP, job_folder, materialize, temporary_stages
from castellan.sources.landing import format_for, read_files


def test_read_files_by_format(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up rows, including a null.
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    df.write.parquet(f"{base}/p.parquet")
    df.write.option("header", "true").csv(f"{base}/c.csv")
    df.write.json(f"{base}/j.json")
    assert format_for(f"{base}/c.csv") == "csv" and format_for(f"{base}/x") == "parquet"
    for path in ("p.parquet", "c.csv", "j.json"):
        got = sorted((int(r["k"]), r["v"]) for r in read_files(spark, f"{base}/{path}").collect())
        assert got == [(1, "a"), (2, None)], path
    typed = read_files(spark, f"{base}/c.csv", schema="k int, v string")
    assert typed.schema.simpleString() == "struct<k:int,v:string>"


def test_table_scan_by_three_part_and_bare_name(spark):
    from castellan.sources.tables import create_or_replace_table, table_scan

    # Made-up rows.
    create_or_replace_table(spark.createDataFrame([(1,)], "k int"), "Demo", "Sales", "Scan_Me")
    assert table_scan(spark, "demo.sales.scan_me").count() == 1
    assert table_scan(spark, "SCAN_ME", catalog="demo", schema="sales").count() == 1


def test_a_folder_without_extension_is_read_by_its_contents(spark):
    folder = job_folder(spark, "test-contents") + "/customers"
    spark.createDataFrame([(1, "a"), (2, None)], "id int, name string").write.csv(folder, header=True)
    assert sorted(map(tuple, read_files(spark, folder).collect())) == [(1, "a"), (2, None)]


def test_threads_keep_their_own_stages(spark):
    """A thread that ends its block deletes no stage of another thread."""

    def job(number: int) -> int:
        with temporary_stages(spark) as keep:
            stages = [materialize(spark.range(number + i)) for i in range(3)]
            return keep(spark.range(sum(stage.count() for stage in stages))).count()

    before = spark.conf.get(SHUFFLE_CLEANUP)
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(job, range(8))) == [3 * n + 3 for n in range(8)]
    assert spark.conf.get(SHUFFLE_CLEANUP) == before
