"""Capture manifests: one JSON array per batch folder, read into one catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.tables import SCHEMAS

MANIFEST = "payload_catalog.json"


def read_manifests(spark: SparkSession, root: str, name: str = MANIFEST) -> DataFrame:
    """Every file called ``name`` under ``root``: its ``path``, ``batch`` (the folder's
    name) and ``elements``, the JSON text of each element of its array.

    ``elements`` is null where the file is no JSON array in UTF-8. A file
    without any bytes counts as missing.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", name).load(root)
        .select("path", F.try_validate_utf8(F.col("content").cast("string")).alias("value"))
    )
    # As one of two elements, the text must be a single complete value with nothing after it.
    pair = F.from_json(F.concat(F.lit("["), "value", F.lit(",0]")), "array<string>")
    array = F.when((F.size(pair) == 2) & F.startswith(F.get(pair, 0), F.lit("[")), F.get(pair, 0))
    return files.select(
        "path",
        F.element_at(F.split("path", "/"), -2).alias("batch"),
        F.from_json(array, "array<string>").alias("elements"),
    )


def catalog_rows(manifests: DataFrame) -> DataFrame:
    """One catalog row per JSON object, with ``ord``, its position in the array from 0.

    Absent fields are null and text is kept as written. Elements that are no
    objects are left out but keep their position.
    """
    columns = StructType.fromDDL(SCHEMAS["capture_catalog"])
    fields = StructType([f for f in columns if f.name not in ("batch", "ord")])
    objects = manifests.select("batch", F.posexplode("elements").alias("ord", "element")).where(
        F.startswith("element", F.lit("{"))
    )
    return objects.select("batch", F.col("ord").cast("long"), F.from_json("element", fields).alias("e")).select(
        "batch", "ord", "e.*"
    )


def scan_catalog(spark: SparkSession, root: str, report: str, name: str = MANIFEST) -> DataFrame:
    """The manifests of all batch folders under ``root`` as one catalog table.

    Batches whose manifest is missing, empty or unreadable give no rows. The
    unreadable ones are listed as JSON lines (``batch``, ``path``) in the new
    folder ``report``.
    """
    manifests = read_manifests(spark, root, name)
    manifests.where("elements is null").select("batch", "path").write.json(report)
    return catalog_rows(manifests)
