"""Loading folders whose files differ in format."""

import datetime as dt
from decimal import Decimal

import pytest

from castellan.plans import ingest
from castellan.session import job_folder
from castellan.sources import landing
from castellan.sources.tables import table_scan

SCHEMA = "id long, text string, amount decimal(15,2), at timestamp_ntz, day date"
#: Made-up values that text formats tend to lose.
TEXTS = [None, "", " ", " padded ", 'say "hi"', "a,b;c", "two\nlines", "00012", "\\N", "null", "naïve ☃", "back\\slash", "{", "'", '""']


def rows(start):
    return [(start + i, text, Decimal("9999999999999.01"), dt.datetime(2025, 1, 2, 3, 4, 5, 678901 + i), None if i % 2 else dt.date(2025, 1, 2))
            for i, text in enumerate(TEXTS)]


CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
       "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def deliver(spark, folder, formats):
    """Write rows in each format, under names that don't tell it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(path(folder))
    for number, (format, options) in enumerate(formats.items()):
        spark.createDataFrame(rows(100 * number), SCHEMA).coalesce(1).write.format(format).options(**options).save(f"{folder}-{number}")
        part = next(f for f in system.listStatus(path(f"{folder}-{number}")) if f.getPath().getName().startswith("part-"))
        system.rename(part.getPath(), path(f"{folder}/delivery{number}.dat"))


def test_every_format_keeps_every_value(spark):
    folder = job_folder(spark, "test-mixed")
    deliver(spark, folder, {"parquet": {}, "orc": {}, "csv": CSV, "json": JSON})
    assert sorted(landing.formats_in_folder(spark, folder)) == ["csv", "json", "orc", "parquet"]
    expected = sorted(row for number in range(4) for row in map(repr, rows(100 * number)))
    for _ in range(2):  # loading again doubles nothing
        ingest.load_mixed_folder(spark, folder, "main", "landing", "mixed_test")
        stored = table_scan(spark, "main.landing.mixed_test")
        assert sorted(repr(tuple(row)) for row in stored.collect()) == expected
    assert [f.dataType for f in stored.schema] == [f.dataType for f in landing.read_mixed_files(spark, folder, SCHEMA).schema]


def test_failed_load_keeps_the_earlier_table(spark):
    good, bad = job_folder(spark, "test-good"), job_folder(spark, "test-bad")
    deliver(spark, good, {"csv": CSV})
    ingest.load_mixed_folder(spark, good, "main", "landing", "kept_test", SCHEMA)
    deliver(spark, bad, {"parquet": {}})
    spark.createDataFrame([('{"id": "not a number"}',)], "value string").coalesce(1).write.text(f"{bad}/more")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE|not a number"):
        ingest.load_mixed_folder(spark, bad, "main", "landing", "kept_test")
    assert table_scan(spark, "main.landing.kept_test").count() == len(TEXTS)


def test_formats_by_first_bytes(spark):
    starts = {b"PAR1\x15": "parquet", b"ORC\x08": "orc", b'\xef\xbb\xbf {"a"': "json", b"id,name": "csv", b"": None}
    assert {start: landing.format_of_contents(start) for start in starts} == starts
    with pytest.raises(ValueError):
        landing.format_of_contents(b"\x1f\x8b\x08\x00")
    empty = job_folder(spark, "test-empty")
    spark.createDataFrame([(1,)], "id long").write.csv(f"{empty}/data", header=True)
    with pytest.raises(ValueError, match="give a schema"):
        landing.read_mixed_files(spark, empty)
