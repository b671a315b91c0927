"""Record files and tables: JSON-lines and bundle writers, the bundle
scanner, conforming loose records to a typed table, and loading it.

A *bundle* is one JSON document ``{"total": n, "parts": [...]}`` of at most
``BUNDLE_RECORDS`` records; a *document* has the same form and holds the
records of one captured response.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import pinned, strip_ws

LAYOUTS = ("lines", "documents", "bundle")
BUNDLE_RECORDS = 1 << 13
STRICT_JSON = {"allowNonNumericNumbers": "false"}

# Typed columns of the parts table, by kind; other keys go to ``extras``.
PART_TEXT = ("brand", "model", "display_name", "location", "created_by")
PART_DOUBLE = ("price_last_purchase", "price_market", "purchase_qty")
PART_INT = ("vendor_count",)
PART_LIST = ("images", "vendors", "category_path")
PART_DICT = ("specifications",)

# Typed columns of the indent-line table.
INDENT_TEXT = (
    "circuit_system", "circuit_part_name", "supply_type", "remarks", "indent_date",
    "required_date", "part_category", "part_category_alt", "uom", "vendor_name",
    "vendor_location", "status", "indent_id",
)
INDENT_DOUBLE = (
    "indent_qty", "approved_qty", "dispatched_qty", "remaining_qty", "amount",
    "gst_amount", "total_amount",
)
INDENT_LIST = ("po_references", "progress_refs", "j_indent_refs", "images", "person_names", "dates")

NUMBER_RE = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def write_records(df: DataFrame, path: str, layout: str = "lines", doc_keys: tuple[str, ...] = ("batch", "stem"),
                  order: tuple[str, ...] = ("seq",)) -> None:
    """Write ``df`` under ``path`` as JSON lines, one document per response
    (``{"batch", "stem", "total", "parts": [...]}``), or ``{total, parts}``
    bundles of bounded size.  Record order inside a document or bundle follows
    ``doc_keys`` and ``order``."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    if layout == "lines":
        df.write.mode("overwrite").json(path)
        return
    keys = [c for c in (*doc_keys, *order) if c in df.columns] or df.columns[:1]
    # Records travel as JSON text beside their sort key, so any column type
    # (maps included) can be ordered and no record is parsed twice.
    rec = F.struct(F.struct(*keys).alias("k"), F.to_json(F.struct(*df.columns)).alias("j"))

    def joined(rs: Column) -> Column:
        return F.concat(F.lit("["), F.array_join(F.transform(F.sort_array(rs), lambda x: x["j"]), ","), F.lit("]"))

    if layout == "documents":
        docs = df.groupBy(*doc_keys).agg(F.collect_list(rec).alias("rs"))
        head = F.to_json(F.struct(*[F.col(k) for k in doc_keys], F.size("rs").alias("total")))
        out = docs.select(
            F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"parts":'), joined(F.col("rs")), F.lit("}")).alias("value")
        )
    else:
        # Row ids count up by one inside a partition, so each run of them makes one bundle.
        row = F.monotonically_increasing_id()
        bundled = df.withColumn("_bundle", row - row % BUNDLE_RECORDS)
        docs = bundled.groupBy("_bundle").agg(F.collect_list(rec).alias("rs"))
        out = docs.select(
            F.concat(F.lit('{"total":'), F.size("rs").cast("string"), F.lit(',"parts":'), joined(F.col("rs")), F.lit("}")).alias("value")
        )
    out.write.mode("overwrite").text(path)


def scan_bundles(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records of every bundle or document under ``paths``, one row each:
    (source_file, doc, seq, record) with ``record`` the raw JSON object.

    A document without a ``parts`` array is rejected whole; array items
    that are not objects are skipped.  The caller names the bundles, so that none is read twice.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(paths).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value")
    )
    doc = raw.select(
        "source_file",
        F.xxhash64("value").alias("doc"),
        pinned(F.from_json("value", "struct<parts:array<string>>", STRICT_JSON)["parts"]).alias("parts"),
    )
    return doc.select("source_file", "doc", F.posexplode("parts").alias("seq", "record")).where(
        strip_ws(F.col("record")).startswith("{")
    )


def document_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per document under ``path``: its response as ``file`` (``batch/stem``),
    the ``total`` it declares and the number of records it ``held``."""
    value = F.col("value")
    return spark.read.text(path).select(
        F.concat_ws("/", F.get_json_object(value, "$.batch"), F.get_json_object(value, "$.stem")).alias("file"),
        F.get_json_object(value, "$.total").cast("bigint").alias("total"),
        F.json_array_length(F.get_json_object(value, "$.parts")).cast("bigint").alias("held"),
    )


def _text(v: Column) -> Column:
    return F.nullif(strip_ws(v), F.lit(""))


def _double(v: Column) -> Column:
    return F.when(v.rlike(NUMBER_RE), strip_ws(v).try_cast("double"))


def _int(v: Column) -> Column:
    return F.when(v.rlike(NUMBER_RE), strip_ws(v).try_cast("double").try_cast("bigint").try_cast("int"))


def _list(v: Column) -> Column:
    return F.coalesce(F.when(strip_ws(v).startswith("["), F.from_json(v, "array<string>")), F.array().cast("array<string>"))


def _dict(v: Column) -> Column:
    return F.coalesce(
        F.when(strip_ws(v).startswith("{"), F.from_json(v, "map<string,string>")),
        F.create_map().cast("map<string,string>"),
    )


def conform_records(
    records: DataFrame,
    text: tuple[str, ...] = PART_TEXT,
    doubles: tuple[str, ...] = PART_DOUBLE,
    ints: tuple[str, ...] = PART_INT,
    lists: tuple[str, ...] = PART_LIST,
    dicts: tuple[str, ...] = PART_DICT,
    drop_private: bool = False,
) -> DataFrame:
    """Typed rows from raw JSON objects (``record``) with ``source_file``.

    Text is trimmed and blank becomes null; a number that does not parse is
    null; a list or object of the wrong kind becomes empty; ``id`` becomes
    ``entity_ref``; every other key lands in ``extras`` as JSON text
    (keys starting with '_' are dropped when ``drop_private``).
    """
    m = pinned(F.from_json(F.col("record"), "map<string,string>"))
    r = records.select("source_file", m.alias("m"))
    mapped = {"id", *text, *doubles, *ints, *lists, *dicts}

    def get(k: str) -> Column:
        return F.col("m")[k]

    extras = F.map_filter(
        "m",
        lambda k, v: ~k.isin(*mapped) & (~k.startswith("_") if drop_private else F.lit(True)),
    )
    return r.select(
        "source_file",
        _text(get("id")).alias("entity_ref"),
        *[_text(get(c)).alias(c) for c in text],
        *[_double(get(c)).alias(c) for c in doubles],
        *[_int(get(c)).alias(c) for c in ints],
        *[_list(get(c)).alias(c) for c in lists],
        *[_dict(get(c)).alias(c) for c in dicts],
        F.coalesce(extras, F.create_map().cast("map<string,string>")).alias("extras"),
    )


def load_table(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    mode: str = "append",
    batch_size: int = 500,
    jdbc_properties: dict[str, str] | None = None,
) -> DataFrame:
    """Load typed rows into ``target`` and return the loaded table.

    ``target`` is a JDBC URL plus ``#table`` (``jdbc:...#parts``) or a
    folder holding a Parquet table.  Modes: ``create`` (fails if the table
    exists), ``recreate`` (replaces it), ``truncate`` (empties it, keeps its
    definition) and ``append``.  Rows get a unique ``import_id`` above the
    largest existing one and the load time ``imported_at``.  Appending makes a
    missing Parquet table, but a database table must exist.
    """
    if mode not in ("create", "recreate", "truncate", "append"):
        raise ValueError("mode must be create, recreate, truncate or append")
    is_jdbc = target.startswith("jdbc:")
    url, _, table = target.partition("#")
    props = dict(jdbc_properties or {})

    def existing() -> DataFrame | None:
        if is_jdbc:
            return spark.read.jdbc(url, table, properties=props)
        try:
            return spark.read.parquet(target)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    base = 0
    if mode == "append":
        prior = existing()
        if prior is not None and "import_id" in prior.columns:
            base = prior.agg(F.coalesce(F.max("import_id"), F.lit(0))).first()[0]
    rows = df.select(
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("import_id"),
        "*",
        F.current_timestamp().alias("imported_at"),
    )
    save_mode = {"create": "errorifexists", "recreate": "overwrite", "truncate": "overwrite", "append": "append"}[mode]
    if is_jdbc:
        # Nested columns are stored as JSON text.
        flat = rows.select(
            *[
                F.to_json(F.col(f.name)).alias(f.name)
                if f.dataType.typeName() in ("array", "map", "struct")
                else F.col(f.name)
                for f in rows.schema.fields
            ]
        )
        writer = flat.write.mode(save_mode).option("batchsize", batch_size)
        if mode == "truncate":
            writer = writer.option("truncate", "true")
        writer.jdbc(url, table, properties=props)
        return spark.read.jdbc(url, table, properties=props)
    rows.write.mode(save_mode).parquet(target)
    return spark.read.parquet(target)
