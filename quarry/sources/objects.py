"""Object sink: one file per row under a root folder or object-store URI.

Executors write their own rows (``mapInArrow``), each object first under a
temporary name and then moved to its key, so a retried task rewrites the
same keys and never leaves a half-written object behind.  The written index
is persisted as Parquet so the caller's plan does not re-run the writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_INDEX_SCHEMA = "key string, size bigint"


def object_root(root: str) -> str:
    """``root`` as pyarrow names it: a plain path for local files, and ``s3`` for Hadoop's names of that store."""
    scheme, _, rest = root.partition(":")
    if scheme == "file":
        return "/" + rest.lstrip("/")
    return f"s3:{rest}" if scheme in ("s3a", "s3n") else root


def write_objects(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    key_col: str = "key",
    content_col: str = "content",
) -> DataFrame:
    """Write ``content_col`` of every row to ``root/<key_col>``; return (key, size)."""

    where = object_root(root)

    def write_batches(batches):
        # Self-contained so that it ships to executors by value.
        import uuid as _uuid

        import pyarrow as _pa
        from pyarrow import fs as _fs

        if "://" in where:
            filesystem, base = _fs.FileSystem.from_uri(where)
        else:
            filesystem, base = _fs.LocalFileSystem(), where
        base = base.rstrip("/")
        for batch in batches:
            keys = batch.column(key_col).to_pylist()
            blobs = batch.column(content_col).to_pylist()
            sizes = []
            for key, blob in zip(keys, blobs):
                target = f"{base}/{key}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                tmp = f"{target}.{_uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(blob or b"")
                filesystem.move(tmp, target)
                sizes.append(len(blob or b""))
            yield _pa.RecordBatch.from_arrays(
                [_pa.array(keys, _pa.string()), _pa.array(sizes, _pa.int64())], names=["key", "size"]
            )

    index_path = f"{root.rstrip('/')}/_index"
    (
        df.select(key_col, content_col)
        .mapInArrow(write_batches, _INDEX_SCHEMA)
        .write.mode("overwrite")
        .parquet(index_path)
    )
    return spark.read.parquet(index_path)


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """Read every stored object back as (path, content)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.pdf")
        .load(root)
        .select("path", "content")
    )
