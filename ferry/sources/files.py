"""File and database sources and sinks: CSV, JSON lines, Parquet, Avro, and JDBC in key ranges.

All readers take a declared schema (a landed file that disagrees is not silently re-typed) and
keep unparseable CSV/JSON records in ``_corrupt_record`` instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true", "escape": '"', "multiLine": "true", "timestampNTZFormat": TIMESTAMP_TEXT,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # Null is written as \\N (as database bulk loaders do) so that an empty text stays an empty text.
    "nullValue": "\\N",
}
JSON_OPTIONS = {"timestampNTZFormat": TIMESTAMP_TEXT}
TARGET_FILE_BYTES = 32 * 1024 * 1024


def records_per_file(avg_row_bytes: float, target_bytes: int = TARGET_FILE_BYTES, lo: int = 100, hi: int = 500_000) -> int:
    """Rows per output file so files come out near ``target_bytes``, clamped to [lo, hi]."""
    if not avg_row_bytes or avg_row_bytes <= 0:
        return hi
    return int(max(lo, min(hi, target_bytes // avg_row_bytes)))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",", max_records_per_file: int | None = None) -> str:
    w = df.write.mode(mode).options(**CSV_OPTIONS).option("sep", sep)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    return (spark.read.options(**CSV_OPTIONS).option("sep", sep).option("mode", "PERMISSIVE")
            .schema(schema).csv(path))


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)
    return path


def read_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**JSON_OPTIONS).option("mode", "PERMISSIVE").schema(schema).json(path)


def avro_available(spark: SparkSession) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
        return True
    except Exception:  # the class is missing when the spark-avro package is not deployed
        return False


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    if not avro_available(df.sparkSession):
        raise RuntimeError("Avro needs the spark-avro package (spark.jars.packages org.apache.spark:spark-avro_2.13)")
    df.write.mode(mode).format("avro").save(path)
    return path


def read_avro(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    if not avro_available(spark):
        raise RuntimeError("Avro needs the spark-avro package (spark.jars.packages org.apache.spark:spark-avro_2.13)")
    reader = spark.read.format("avro")
    return (reader.schema(schema) if schema else reader).load(path)


def range_predicates(column: str, lo: int, hi: int, n: int) -> list[str]:
    """n inclusive, non-overlapping key ranges covering [lo, hi]; plus one predicate for null keys."""
    if hi < lo:
        return [f"{column} IS NULL"]
    n = max(1, min(n, hi - lo + 1))
    width = (hi - lo + 1) // n
    extra = (hi - lo + 1) % n
    preds, start = [], lo
    for i in range(n):
        end = start + width - 1 + (1 if i < extra else 0)
        preds.append(f"{column} BETWEEN {start} AND {end}")
        start = end + 1
    preds.append(f"{column} IS NULL")
    return preds


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lo: int, hi: int, n: int,
                     properties: dict | None = None) -> DataFrame:
    """Read a table over JDBC in n parallel key ranges (one task per range, each range read once)."""
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lo, hi, n), properties=properties or {})


def with_source_file(df: DataFrame) -> DataFrame:
    """Tag rows of a file read with the path of the file they came from."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))
