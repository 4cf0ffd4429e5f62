"""Reading landed files and named source tables.

Landed tables are one Parquet dataset per landing folder. ``read_files`` is the
general loader for a folder of files whose format is given or guessed from the
file extensions; ``read_mixed_files`` looks into the files instead, which may differ in
format; ``read_table`` reads one named dataset under a root folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Landed tables and the key columns that identify one record in each.
LANDED_KEYS: dict[str, list[str]] = {
    "landed_customers": ["c_custkey"],
    "landed_suppliers": ["s_suppkey"],
    "landed_nations": ["n_nationkey"],
    "landed_orders": ["o_orderkey"],
    "landed_lines": ["l_orderkey", "l_linenumber"],
}

# Landed tables that carry file arrival columns, with the table name each feeds.
ARRIVING_TABLES: dict[str, str] = {
    "landed_customers": "customers",
    "landed_suppliers": "suppliers",
    "landed_orders": "orders",
}

_EXTENSION_FORMATS = {
    ".parquet": "parquet",
    ".orc": "orc",
    ".csv": "csv",
    ".json": "json",
    ".jsonl": "json",
    ".avro": "avro",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the dataset ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_stored_file(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``file_time`` from the file each row is stored in, where the table has no such columns."""
    stored = {"source_file": F.col("_metadata.file_path"), "file_time": F.col("_metadata.file_modification_time").cast("timestamp_ntz")}
    return df.withColumns({name: column for name, column in stored.items() if name not in df.columns})


def with_stored_folder(df: DataFrame) -> DataFrame:
    """Set ``source_file`` to the name of the folder each row is stored in; of a folder KEY=NAME, to NAME."""
    folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
    return df.withColumn("source_file", F.substring_index(folder, "=", -1))


def format_for(path: str, default: str | None = "parquet") -> str | None:
    """Guess a file format from a path's extension."""
    lowered = path.lower().rstrip("/")
    for ext, fmt in _EXTENSION_FORMATS.items():
        if lowered.endswith(ext):
            return fmt
    return default


def read_files(
    spark: SparkSession,
    path: str,
    format: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a folder (or file) as one relation, as a table-loading statement does.

    The format is taken from the argument, else from the path's extension, else
    from the files' first bytes; files of several formats are read together. Columnar formats merge the schemas of their files; text formats
    read a header and infer types unless a schema is given.
    """
    fmt = format or format_for(path, None)
    if fmt is None:
        found = formats_in_folder(spark, path)
        if len(found) != 1:
            return read_mixed_files(spark, path, schema)
        fmt = next(iter(found))
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt in ("parquet", "orc"):
        reader = reader.option("mergeSchema", "true")
    elif fmt == "csv":
        reader = reader.option("header", "true")
        if schema is None:
            reader = reader.option("inferSchema", "true")
    return reader.option("recursiveFileLookup", "true").load(path)


#: Reading text without changing a value: only empty fields without quotes are null.
TEXT_OPTIONS = {
    "csv": {
        "header": "true", "enforceSchema": "false", "multiLine": "true", "escape": '"', "emptyValue": "",
        "nullValue": "\ue000", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "maxCharsPerColumn": "-1", "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


def format_of_contents(start: bytes) -> str | None:
    """A file's format by its first bytes; None for an empty file."""
    if not start:
        return None
    if start.startswith(b"PAR1"):
        return "parquet"
    if start.startswith(b"ORC"):
        return "orc"
    text = start.removeprefix(b"\xef\xbb\xbf").lstrip()
    if b"\x00" in text or start.startswith((b"\x1f\x8b", b"BZh", b"PK\x03\x04", b"\x28\xb5\x2f\xfd")):
        raise ValueError(f"unknown or compressed contents: {start!r}")
    return "json" if text.startswith(b"{") else "csv"


def formats_in_folder(spark: SparkSession, folder: str, readers: int = 32, length: int = 8) -> dict[str, list[str]]:
    """The data files below ``folder`` by format, found by opening each for its first bytes.

    Names say nothing about formats, but files whose name starts with ``_`` or ``.`` are no data.
    """
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(context._jsc.hadoopConfiguration())
    files, listing = [], system.listFiles(path, True)
    while listing.hasNext():
        file = listing.next().getPath()
        if not file.getName().startswith(("_", ".")):
            files.append(file)

    def first_bytes(file) -> bytes:
        stream = system.open(file)
        try:
            return bytes(b for b in (stream.read() for _ in range(length)) if b >= 0)
        finally:
            stream.close()

    found: dict[str, list[str]] = {}
    with ThreadPoolExecutor(readers) as pool:
        for file, start in zip(files, pool.map(first_bytes, files)):
            try:
                format = format_of_contents(start)
            except ValueError as error:
                raise ValueError(f"{file.toString()}: {error}") from None
            if format:
                found.setdefault(format, []).append(file.toString())
    return found


def read_mixed_files(spark: SparkSession, folder: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a folder of Parquet, ORC, CSV (with a header line) and JSON-lines files as one relation.

    Text files carry no types, so the schema comes from the columnar files unless it is
    given. A text file that does not fit it fails the read rather than losing values.
    """
    found = formats_in_folder(spark, folder)
    if schema is None:
        typed = next((f for f in ("parquet", "orc") if f in found), None)
        if typed is None:
            raise ValueError(f"no file in {folder} carries types: give a schema")
        schema = spark.read.format(typed).option("mergeSchema", "true").load(found[typed]).schema
    parts = [
        spark.read.schema(schema).options(**TEXT_OPTIONS.get(format, {})).format(format).load(paths)
        for format, paths in sorted(found.items())
    ]
    result = parts[0] if parts else spark.createDataFrame([], schema)
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
