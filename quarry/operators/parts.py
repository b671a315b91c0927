"""Parts extraction: one part row per display-name anchor of a catalogue
response, with identity, price envelope, purchase quantity, vendors,
images, location, creator and category path.

Each segment is the run of stream tokens from one display-name reference up
to the next.  Prices are a heuristic: the smallest and largest unreferenced
numbers over 100 in the segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import rpc
from quarry.functions.classify import is_display_name
from quarry.functions.text import pinned
from quarry.operators import captures as C
from quarry.operators import catalogue as K
from quarry.operators import decode as D

PRICE_FLOOR = 100.0
QTY_CEILING = 1000.0

PART_COLUMNS = (
    "brand", "model", "id", "display_name", "price_last_purchase", "price_market",
    "purchase_qty", "vendor_count", "images", "specifications", "vendors", "location",
    "category_path", "created_by",
)


def _refs_of(tokens: Column, cls: str) -> Column:
    return F.transform(F.filter(tokens, lambda t: t["entry"]["cls"] == cls), lambda t: t["entry"]["ref"])


def part_attributes(tokens: Column) -> Column:
    """Ordered distinct images and vendors, first location and creator."""
    vendors = F.array_distinct(_refs_of(tokens, "vendor"))
    return F.struct(
        F.array_distinct(_refs_of(tokens, "image")).alias("images"),
        vendors.alias("vendors"),
        F.get(_refs_of(tokens, "location"), 0).alias("location"),
        F.get(_refs_of(tokens, "creator"), 0).alias("created_by"),
        F.when(F.size(vendors) > 0, F.size(vendors)).cast("int").alias("vendor_count"),
    )


def price_envelope(tokens: Column) -> Column:
    """Min (last purchase) and max (market) of unreferenced numbers over 100."""
    prices = F.filter(D.numbers(tokens), lambda v: v > PRICE_FLOOR)
    return F.struct(
        F.coalesce(F.array_min(prices), F.lit(0.0)).alias("price_last_purchase"),
        F.coalesce(F.array_max(prices), F.lit(0.0)).alias("price_market"),
    )


def purchase_quantity(tokens: Column) -> Column:
    """Third value of the first (float > 100, numeric zero, whole float in (0, 1000)) triple."""
    n = F.size(tokens)
    starts = F.filter(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
        lambda j: (n >= 3)
        & (F.get(tokens, j)["kind"] == "float")
        & (F.get(tokens, j)["d"] > PRICE_FLOOR)
        & F.get(tokens, j + 1)["kind"].isin("int", "float")
        & F.get(tokens, j + 1)["entry"]["ref"].isNull()
        & (F.get(tokens, j + 1)["d"] == 0.0)
        & (F.get(tokens, j + 2)["kind"] == "float")
        & (F.get(tokens, j + 2)["d"] > 0)
        & (F.get(tokens, j + 2)["d"] < QTY_CEILING)
        & (F.get(tokens, j + 2)["d"] == F.floor(F.get(tokens, j + 2)["d"])),
    )
    first = F.get(starts, 0)
    return F.when(first.isNotNull(), F.get(tokens, first + 2)["d"].cast("int"))


def part_segments(responses: DataFrame) -> DataFrame:
    """One row per display-name anchor: (batch, stem, seq, pos, key, name, tokens)."""
    d = D.with_name_anchors(D.with_classes(responses, "parts"))
    segs = D.segments(F.col("resolved"), F.col("anchors"))
    return D.exploded_segments(d.withColumn("segs", segs), F.col("segs"), ["batch", "stem"])


def part_counts(responses: DataFrame) -> DataFrame:
    """How many parts each response holds: the display names that its tokens refer to.

    Equals the number of part segments, without building them.
    """
    named = F.filter(
        F.transform("table", lambda s, k: F.when(is_display_name(s), (k + 1).cast("bigint"))),
        lambda k: k.isNotNull(),
    )
    used = F.transform(F.filter("tokens", lambda t: t["kind"] == "int"), lambda t: t["i"])
    d = responses.withColumn("_named", pinned(F.array_intersect(named, used)))
    names = F.array_distinct(F.transform("_named", lambda k: F.get("table", (k - 1).cast("int"))))
    return d.select("batch", "stem", F.greatest(F.coalesce(F.size(names), F.lit(0)), F.lit(0)).alias("parts"))


def may_hold_parts(payload: Column) -> Column:
    """Whether a response can hold parts: its request asked for them or is unknown."""
    return F.coalesce(rpc.payload_method(payload) == rpc.PARTS_METHOD, F.lit(True))


def parts_from_segments(segs: DataFrame) -> DataFrame:
    ident = K.part_identity(F.col("name"))
    s = segs.select(
        "batch",
        "stem",
        "seq",
        F.col("pos").alias("anchor_pos"),
        "name",
        ident.alias("ident"),
        part_attributes(F.col("tokens")).alias("a"),
        price_envelope(F.col("tokens")).alias("p"),
        purchase_quantity(F.col("tokens")).alias("purchase_qty"),
    )
    return s.select(
        "batch",
        "stem",
        "seq",
        "anchor_pos",
        F.col("ident.brand").alias("brand"),
        F.col("ident.model").alias("model"),
        F.col("ident.id").alias("id"),
        F.col("name").alias("display_name"),
        "p.price_last_purchase",
        "p.price_market",
        "purchase_qty",
        "a.vendor_count",
        "a.images",
        F.create_map().cast("map<string,string>").alias("specifications"),
        "a.vendors",
        "a.location",
        "a.created_by",
    )


def parts_from_responses(responses: DataFrame, captures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parts of decoded responses with the category path of each response's
    catalog entry."""
    parts = parts_from_segments(part_segments(responses))
    paths = C.attach_catalog(captures, catalog).select("batch", "stem", "category_path")
    return parts.join(paths, ["batch", "stem"], "left").select(
        "batch", "stem", "seq", "anchor_pos", *PART_COLUMNS
    )


def extract_parts(captures: DataFrame, catalog: DataFrame, type_signature: str | None = None) -> DataFrame:
    """The whole parts job: decode, anchor, segment, extract and attach the
    category path of each response's catalog entry.  Responses to requests
    for anything but parts are left out before they are decoded."""
    kwargs = {"type_signature": type_signature} if type_signature else {}
    asked = captures.where(may_hold_parts(F.col("payload")))
    return parts_from_responses(D.decoded_responses(asked, **kwargs), captures, catalog)
