"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loamflow.session import get_setting_bytes, changed_settings
from loamflow.sources.files import TemporaryFolder

# Dictionary encoding and statistics cost more time than they save for files that are always fully scanned.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder under ``spark.checkpoint.dir`` that does not outlive the application."""
    return TemporaryFolder(spark, _get_scratch_root(spark), "loamflow")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new scratch folder."""
    return f"{create_scratch_folder(spark).path}/{name}"


def materialize(
    rows: DataFrame, folder: TemporaryFolder | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, passing ``options`` to the writer.

    This truncates the lineage and gives Spark the actual size of a join's smaller side. That side is
    broadcast if it is under the session's threshold. Otherwise Spark uses a shuffle join, whose
    skewed partitions adaptive query execution can split.
    """
    spark = rows.sparkSession
    path = f"{(folder or create_scratch_folder(spark)).path}/{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    with create_scratch_folder(rows.sparkSession) as folder:
        yield materialize(rows, folder)


@contextmanager
def staged_in_pieces(rows: DataFrame, row_bytes: int) -> Iterator[DataFrame]:
    """Like :func:`staged`, but limit each read task to the rows that fit in one split at ``row_bytes`` per row.

    Spark sizes input splits by compressed bytes, which can be far less than the size in a sort or shuffle.
    To compensate, cap the rows per file and configure the session to read one file per task within the context.
    """
    spark = rows.sparkSession
    split_bytes = get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
    with create_scratch_folder(spark) as folder:
        staged_df = materialize(
            rows,
            folder,
            maxRecordsPerFile=str(max(split_bytes // row_bytes, 1)),
            **_SCRATCH_WRITE_OPTIONS,
        )
        with changed_settings(
            spark, {"spark.sql.files.openCostInBytes": str(split_bytes)}
        ):
            yield staged_df


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame with known size statistics, without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(spark_schema.names)
    }
    return spark.createDataFrame(
        pa.table(columns).cast(to_arrow_schema(spark_schema)), spark_schema
    )
