"""Per-file Parquet schemas, read where the files are.

A dataset's contract holds for every file, so every footer is read, in one
Spark job whatever the number of files and datasets. Each task reduces its
files to their distinct schemas, with a count and an example file each; only
these come back to the driver.

Workers open the files with Arrow: they need pyarrow and access to the store
by its own credentials (local folders, HDFS, S3, GCS). They don't need this
package.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

_FILES_PER_TASK = 16


@dataclass(frozen=True)
class FileSchema:
    """A schema that some files of a dataset share: top-level columns with the type names that Spark prints."""

    columns: list[tuple[str, str]]
    example: str
    files: int


def _schema_reader():
    """A self-contained ``mapInArrow`` body: (dataset, path) in, distinct schemas out."""

    def read(batches):
        from urllib.parse import quote

        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq
        from pyspark.errors import PySparkTypeError
        from pyspark.sql.pandas.types import from_arrow_type

        def type_name(kind) -> str:
            if pa.types.is_dictionary(kind):
                kind = kind.value_type
            if pa.types.is_timestamp(kind) and kind.unit == "ns":
                return "timestamp"  # the older 96-bit form
            try:
                return from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()
            except PySparkTypeError:
                return str(kind)

        seen = {}
        for batch in batches:
            for dataset, path in zip(*(column.to_pylist() for column in batch.columns)):
                # Spark leaves letters outside ASCII as they are; Arrow wants them as percent codes.
                uri = quote(path.replace("s3a://", "s3://", 1).replace("s3n://", "s3://", 1), safe="%/:=+,;@!$&'()*~")
                fs, inner = pafs.FileSystem.from_uri(uri)
                with fs.open_input_file(inner) as file:
                    fields = list(pq.ParquetFile(file).schema_arrow)
                key = dataset, tuple((field.name, type_name(field.type)) for field in fields)
                example, files = seen.get(key, (path, 0))
                seen[key] = min(example, path), files + 1
        names = pa.array([[name for name, _ in columns] for _, columns in seen], pa.list_(pa.string()))
        types = pa.array([[kind for _, kind in columns] for _, columns in seen], pa.list_(pa.string()))
        yield pa.record_batch([pa.array([dataset for dataset, _ in seen], pa.int32()), names, types,
                               pa.array([example for example, _ in seen.values()], pa.string()),
                               pa.array([files for _, files in seen.values()], pa.int64())],
                              ["dataset", "names", "types", "example", "files"])

    return read


def distinct_file_schemas(spark: SparkSession, *datasets: list[str]) -> list[list[FileSchema]]:
    """For each dataset (a list of paths), the distinct schemas among its files, by their first files' names."""
    files = [(number, file) for number, paths in enumerate(datasets) for file in sorted(spark.read.parquet(*paths).inputFiles())]
    tasks = max(1, min(len(files) // _FILES_PER_TASK, spark.sparkContext.defaultParallelism * 4))
    rows = (spark.createDataFrame(files, "dataset int, path string").coalesce(tasks)
            .mapInArrow(_schema_reader(), "dataset int, names array<string>, types array<string>, example string, files long").collect())
    found: dict[tuple, FileSchema] = {}
    for row in rows:
        columns = list(zip(row.names, row.types))
        key = row.dataset, tuple(columns)
        other = found.get(key, FileSchema(columns, row.example, 0))
        found[key] = FileSchema(columns, min(other.example, row.example), other.files + row.files)
    return [sorted((schema for (dataset, _), schema in found.items() if dataset == number), key=lambda s: s.example)
            for number in range(len(datasets))]
