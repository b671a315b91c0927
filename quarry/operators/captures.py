"""Jobs over captured RPC traffic: health counts, request parsing, capture
filtering, catalog attachment, method routing, replay upserts, page planning
and repeat detection.

A capture is identified by ``(batch, stem)``; catalog entries point at
captures through ``dump = stem``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import rpc
from quarry.functions.text import strip_ws

DEFAULT_RPC_PATHS = ("/erp/catalog", "/erp/indent", "/erp/indentDetail")
DEFAULT_METHODS = (rpc.PARTS_METHOD, rpc.LIST_METHOD, rpc.DETAIL_METHOD)
RANK_WIDTH = 1 << 16


def body_outcome(body: Column) -> Column:
    """'ok', 'error', 'empty' or 'other' for a response body."""
    t = strip_ws(body)
    return (
        F.when(t.startswith("//OK"), "ok")
        .when(t.startswith("//EX"), "error")
        .when(t == "", "empty")
        .otherwise("other")
    )


def capture_health(captures: DataFrame) -> DataFrame:
    o = body_outcome(F.col("body"))
    return captures.groupBy("batch").agg(
        F.count(F.lit(1)).alias("captures"),
        *[F.count_if(o == k).alias(k) for k in ("ok", "error", "empty", "other")],
    )


def scan_captures(captures: DataFrame) -> DataFrame:
    return captures.select("batch", "stem", "payload", "body", F.col("batch").contains("gap").alias("is_gap"))


def request_table(captures: DataFrame) -> DataFrame:
    """Every captured request parsed into header fields, entity id, indent
    token (decoded) and list offset."""
    strings = rpc.payload_strings(F.col("payload"))
    last = rpc.payload_last_field(F.col("payload"))
    method = F.get(strings, 3)
    token = F.when(method == rpc.DETAIL_METHOD, last)
    return captures.where(F.col("payload").isNotNull()).select(
        "batch",
        "stem",
        F.get(strings, 0).alias("base_url"),
        F.get(strings, 1).alias("permutation"),
        F.get(strings, 2).alias("service"),
        method.alias("method"),
        rpc.last_digit_string(strings).alias("entity_id"),
        token.alias("indent_token"),
        rpc.decode_long(token).alias("indent_id"),
        F.when(method == rpc.LIST_METHOD, last.try_cast("int")).alias("offset"),
    )


def wanted_calls(
    traffic: DataFrame,
    rpc_paths: tuple[str, ...] = DEFAULT_RPC_PATHS,
    methods: tuple[str, ...] = DEFAULT_METHODS,
) -> DataFrame:
    """The successful RPC calls of wanted methods."""
    path = F.try_parse_url(F.col("url"), F.lit("PATH"))
    return traffic.where(
        (F.col("http_method") == "POST")
        & (F.col("status") == 200)
        & path.isin(list(rpc_paths))
        & rpc.payload_method(F.col("payload")).isin(list(methods))
    )


def capture_rows(calls: DataFrame, number: Column) -> DataFrame:
    """Catalog rows of calls; the stem is the time of capture and a ``number`` unique in the run."""
    strings = rpc.payload_strings(F.col("payload"))
    return calls.select(
        "run",
        "ord",
        F.concat(F.col("captured_at_ms").cast("string"), F.lit("_"), number.cast("string")).alias("stem"),
        F.get(strings, 3).alias("method"),
        rpc.last_digit_string(strings).alias("entity_id"),
        "folder",
        "category",
        "body",
    )


def filter_captures(
    traffic: DataFrame,
    rpc_paths: tuple[str, ...] = DEFAULT_RPC_PATHS,
    methods: tuple[str, ...] = DEFAULT_METHODS,
) -> DataFrame:
    """Successful RPC calls of wanted methods, numbered per run into stems.

    Rows are hashed once on ``(run, ord bucket)``: the same exchange serves
    the removal of repeated rows and the numbering inside each bucket, and a
    hot run is spread over many buckets.
    """
    kept = (
        wanted_calls(traffic, rpc_paths, methods)
        .withColumn("_bucket", F.floor(F.col("ord") / RANK_WIDTH))
        .repartition("run", "_bucket")
        .dropDuplicates(["run", "_bucket", "ord"])
    )
    counts = kept.groupBy("run", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "run",
        "_bucket",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("run").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    n = F.row_number().over(Window.partitionBy("run", "_bucket").orderBy("ord")) + F.col("_offset")
    return capture_rows(kept.join(offsets, ["run", "_bucket"]), n)


def catalog_winners(catalog: DataFrame) -> DataFrame:
    """The last catalog entry per dump (batch ascending, then ord)."""
    entry = F.struct("folder", "category", "indent_id", "method", "entity_id")
    return catalog.groupBy("dump").agg(F.max_by(entry, F.struct("batch", "ord")).alias("e"))


def category_path(folder: Column, category: Column) -> Column:
    return F.filter(F.array(folder, category), lambda x: x.isNotNull() & (x != ""))


def attach_catalog(captures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Category path and encoded indent id of each capture's winning entry."""
    w = catalog_winners(catalog)
    return (
        captures.select("batch", "stem")
        .join(w, F.col("stem") == F.col("dump"), "left")
        .select(
            "batch",
            "stem",
            F.coalesce(
                category_path(F.col("e.folder"), F.col("e.category")), F.array().cast("array<string>")
            ).alias("category_path"),
            F.col("e.indent_id").alias("indent_id"),
        )
    )


def route_captures(captures: DataFrame, catalog: DataFrame, method: str = rpc.DETAIL_METHOD) -> DataFrame:
    """Captures tagged with ``method`` per batch, or the whole batch when none is."""
    tagged = (
        catalog.where(F.col("method") == method)
        .select("batch", F.col("dump").alias("stem"), F.lit(True).alias("matched"))
        .distinct()
    )
    marked = captures.select("batch", "stem").join(tagged, ["batch", "stem"], "left")
    per_batch = marked.groupBy("batch").agg(F.bool_or(F.coalesce("matched", F.lit(False))).alias("any_match"))
    return (
        marked.join(per_batch, "batch")
        .where(~F.col("any_match") | F.col("matched").isNotNull())
        .select("batch", "stem")
    )


def good_replay(status: Column, body: Column) -> Column:
    return (status == 200) & strip_ws(body).startswith("//OK")


def refresh_captures(captures: DataFrame, replays: DataFrame) -> DataFrame:
    """Upsert replays into captures without replacing a good body by a bad one.

    Replays are reduced to one row per stem first; captures are joined to
    that summary (broadcast by AQE when it is small) so the large capture
    bodies move at most once.
    """
    good = good_replay(F.col("status"), F.col("body"))
    summary = replays.groupBy("batch", "stem").agg(
        F.max_by(F.col("body"), F.when(good, F.col("ord"))).alias("replay_body"),
        F.bool_or(good).alias("ok"),
    )
    known = captures.select(
        "batch", "stem", "payload", F.col("body").alias("capture_body")
    ).join(summary, ["batch", "stem"], "left")
    known = known.select(
        "batch",
        "stem",
        "payload",
        F.when(F.col("ok"), F.col("replay_body")).otherwise(F.col("capture_body")).alias("body"),
        F.coalesce("ok", F.lit(False)).alias("ok"),
        (F.col("ok").isNotNull() & ~F.col("ok")).alias("skipped_write"),
    )
    only = summary.where("ok").join(captures.select("batch", "stem"), ["batch", "stem"], "left_anti")
    only = only.select(
        "batch",
        "stem",
        F.lit(None).cast("string").alias("payload"),
        F.col("replay_body").alias("body"),
        F.lit(True).alias("ok"),
        F.lit(False).alias("skipped_write"),
    )
    return known.unionByName(only)


def missing_pages(
    catalog: DataFrame, page_size: int = 100, horizon: int | None = None, pages_beyond: int = 0
) -> DataFrame:
    """List-page offsets on the ``page_size`` grid up to ``horizon`` not captured.

    The horizon defaults to the largest captured offset and ``pages_beyond``
    more pages. The grid is dealt over all tasks as a range.
    """
    listed = catalog.where((F.col("method") == rpc.LIST_METHOD) & F.col("offset").isNotNull()).select("offset")
    if horizon is None:
        horizon = max(listed.agg(F.max("offset")).first()[0] or 0, 0) + pages_beyond * page_size
    grid = catalog.sparkSession.range(0, horizon + 1, page_size).select(F.col("id").cast("int").alias("offset"))
    return grid.where("offset > 0").join(listed, "offset", "left_anti")


# A request text up to the field before its last filled one, that field, the last filled one, and bars at the end.
PAGE_FIELDS = r"(?s)^(.*\|)?([^|]*)\|([^|]+)(\|*)$"


def list_page_requests(catalog: DataFrame, page_size: int = 100, horizon: int | None = None) -> DataFrame:
    """Request text for every list page not captured yet, and two pages beyond the last one.

    The latest captured list request serves as template: its last field is
    the offset and the one before it the page size. Without any, ``request``
    is null.
    """
    latest = catalog.where(F.col("method") == rpc.LIST_METHOD).agg(
        F.max_by("payload", F.struct("captured_at_ms", "batch", "ord")).alias("template")
    )
    before, after = (F.regexp_extract("template", PAGE_FIELDS, k) for k in (1, 4))
    return (
        missing_pages(catalog, page_size, horizon, pages_beyond=2)
        .crossJoin(F.broadcast(latest))
        .select("offset", F.concat(before, F.lit(f"{page_size}|"), F.col("offset").cast("string"), after).alias("request"))
    )


def duplicate_keys(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` entity ids captured most often (more than once), ranked."""
    eid = strip_ws(F.col("entity_id"))
    counts = (
        catalog.where(F.col("entity_id").isNotNull() & (eid != ""))
        .groupBy(eid.alias("entity_id"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("batch", "ord")).alias("first"))
        .where(F.col("copies") > 1)
    )
    top = counts.orderBy(F.desc("copies"), "first").limit(n)
    # The window runs over the n rows left after the top-k limit.
    return top.select(
        "entity_id",
        "copies",
        F.row_number().over(Window.orderBy(F.desc("copies"), "first")).cast("int").alias("rank"),
    )
