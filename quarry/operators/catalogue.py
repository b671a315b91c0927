"""Rendered catalogue jobs: folder tiles, part cards and vendor popups.

Tiles are read in screen order per UI run; cards carry their visible text
and, for many, a CSS-class-to-text map; popups list vendors in sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import WS, clean_lines, collapse_ws, first_nonblank_line, pinned, strip_ws

PARENT_RE = rf"(?iU)\d+{WS}+categor"
LEAF_RE = rf"(?iU)\d+{WS}+(?:specification|parts?)"
EXPECTED_RE = rf"(?iU)(\d+){WS}+parts?"
# Display names: brand, '(', model (longest, may nest parentheses), ').', digits.
NAME_RE = r"(?U)^([^(]+)\((.+)\)\.(\d+)$"

TOP_CLASS = "tile-top"
CHILD_CLASS = "tile-child"
PATH_SEP = " > "


# ------------------------------------------------------------ stored pages

CLASS_ATTR_RE = r"(?:^|[^\w-])class\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"

# Class-name fragments that have marked a part card, most specific first.
CARD_SELECTORS = (
    "partCard", "PartCard", "part-card", "partListItem", "PartListItem", "partItem", "PartItem",
    "partRow", "PartRow", "listItem", "ListItem",
)


def class_attributes(html: Column) -> Column:
    """The values of all class attributes of a page, in order."""
    return F.transform(
        F.regexp_extract_all(html, F.lit(CLASS_ATTR_RE), 0),
        lambda v: F.coalesce(
            F.nullif(F.regexp_extract(v, CLASS_ATTR_RE, 1), F.lit("")), F.regexp_extract(v, CLASS_ATTR_RE, 2)
        ),
    )


def class_census(pages: DataFrame) -> DataFrame:
    """How many pages use each CSS class name."""
    names = F.flatten(F.transform(class_attributes(F.col("html")), lambda v: F.split(v, r"(?U)\s+")))
    per_page = pages.select("page_id", F.explode(F.array_distinct(F.filter(names, lambda n: n != ""))).alias("class_name"))
    return per_page.groupBy("class_name").agg(F.count_distinct("page_id").alias("pages"))


def selector_probe(pages: DataFrame, candidates: tuple[str, ...] = CARD_SELECTORS) -> DataFrame:
    """Per page, the first candidate that some class attribute contains, and how many contain it.

    Pages without a hit, also those without HTML, have a null ``selector`` and
    no ``hits``. All candidates are tried inside the page's own row.
    """
    p = pages.select("page_id", pinned(class_attributes(F.col("html"))).alias("_classes"))

    def found(candidate: str) -> Column:
        hits = F.size(F.filter("_classes", lambda v: F.contains(v, F.lit(candidate))))
        return F.when(hits > 0, F.struct(F.lit(candidate).alias("selector"), hits.alias("hits")))

    first = p.select("page_id", F.coalesce(*[found(c) for c in candidates]).alias("first"))
    return first.select("page_id", "first.selector", F.coalesce("first.hits", F.lit(0)).cast("long").alias("hits"))


# -------------------------------------------------------------------- tiles


def profile_tiles(tiles: DataFrame) -> DataFrame:
    label = F.col("label")
    is_leaf = ~label.rlike(PARENT_RE) & label.rlike(LEAF_RE)
    expected = F.regexp_extract(label, EXPECTED_RE, 1)
    return tiles.select(
        "run",
        "pos",
        is_leaf.alias("is_leaf"),
        F.coalesce(F.when(expected != "", expected.try_cast("bigint")), F.lit(0).cast("bigint")).alias("expected"),
        collapse_ws(F.lower(label)).alias("key"),
    )


def folder_paths(tiles: DataFrame, top: str = TOP_CLASS, child: str = CHILD_CLASS, width: int = 1 << 12) -> DataFrame:
    """Two-level folder path per tile: the last top-level label carried forward.

    A run is one walk over the rendered tree, and one run may hold most of
    the tiles, so the carry-forward is not a window over whole runs.  Tiles
    are cut into blocks of ``width`` positions: a running window inside each
    block (at most ``width`` rows, as positions are unique per run), plus the
    last top-level label of earlier blocks from a small per-block table.
    Before the first top-level tile, the first tile of the run stands in.
    """
    classes = F.split(strip_ws(F.col("css_class")), rf"(?U){WS}+")
    is_top = F.array_contains(classes, top) & ~F.array_contains(classes, child)
    t = tiles.select("run", "pos", "label", is_top.alias("is_top"), F.floor(F.col("pos") / width).alias("_blk"))
    top_label = F.when(F.col("is_top"), F.col("label"))
    blocks = t.groupBy("run", "_blk").agg(F.max_by(top_label, F.when(F.col("is_top"), F.col("pos"))).alias("_last_top"))
    earlier = Window.partitionBy("run").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("run", "_blk", F.last("_last_top", ignorenulls=True).over(earlier).alias("_prev_top"))
    firsts = t.groupBy("run").agg(F.min_by("label", "pos").alias("_first_label"), F.min("pos").alias("_first_pos"))
    inside = Window.partitionBy("run", "_blk").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    anchor = F.coalesce(
        F.last(top_label, ignorenulls=True).over(inside),
        F.col("_prev_top"),
        F.when(F.col("pos") > F.col("_first_pos"), F.col("_first_label")),
    )
    path = F.when(F.col("is_top") | F.isnull(anchor), F.array("label")).otherwise(F.array(anchor, F.col("label")))
    return (
        t.join(blocks, ["run", "_blk"], "left")
        .join(firsts, "run", "left")
        .select("run", "pos", F.array_join(path, PATH_SEP).alias("folder_path"))
    )


def leaf_labels(tiles: DataFrame) -> DataFrame:
    """Distinct leaf labels with their advertised part count and key."""
    prof = profile_tiles(tiles).join(tiles.select("run", "pos", "label"), ["run", "pos"])
    return prof.where("is_leaf").select("label", "expected", "key").distinct()


def capture_yield(tiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Leaf labels whose RPC count times ten is under half the advertised count."""
    rpcs = catalog.where(F.col("category").isNotNull()).groupBy(F.col("category").alias("label")).agg(
        F.count(F.lit(1)).alias("rpcs")
    )
    leaves = leaf_labels(tiles).select("label", "expected")
    return (
        leaves.join(rpcs, "label", "left")
        .select("label", "expected", F.coalesce("rpcs", F.lit(0)).cast("bigint").alias("rpcs"))
        .where(F.col("rpcs") * 10 < F.col("expected") / 2)
    )


# -------------------------------------------------------------------- cards


def card_names(cards: DataFrame) -> DataFrame:
    return cards.withColumn("part_name", first_nonblank_line(F.col("text"))).where(
        F.col("part_name").isNotNull()
    )


def first_seen_cards(cards: DataFrame) -> DataFrame:
    """The first card per part name within each (run, folder) visit."""
    return (
        card_names(cards)
        .groupBy("run", "folder_path", "part_name")
        .agg(F.min("pos").alias("pos"))
    )


def folder_summary(cards: DataFrame) -> DataFrame:
    """Distinct first-seen cards per folder path with a grand total row."""
    firsts = first_seen_cards(cards)
    per_path = firsts.groupBy("folder_path").agg(F.count(F.lit(1)).alias("parts"))
    total = per_path.agg(F.lit(None).cast("string").alias("folder_path"), F.coalesce(F.sum("parts"), F.lit(0)).alias("parts"))
    return per_path.unionByName(total)


def part_identity(names: Column) -> Column:
    """Struct(brand, model, id) of a display name, or null when it does not match."""
    b = F.regexp_extract(names, NAME_RE, 1)
    m = F.regexp_extract(names, NAME_RE, 2)
    d = F.regexp_extract(names, NAME_RE, 3)
    return F.when(
        names.rlike(NAME_RE),
        F.struct(strip_ws(b).alias("brand"), strip_ws(m).alias("model"), F.concat(m, F.lit("."), d).alias("id")),
    )


def card_identity(cards: DataFrame) -> DataFrame:
    names = card_names(cards).select(F.col("part_name").alias("display_name")).distinct()
    ident = part_identity(F.col("display_name"))
    return names.where(ident.isNotNull()).select(
        "display_name", ident["brand"].alias("brand"), ident["model"].alias("model"), ident["id"].alias("id")
    )


# ------------------------------------------------------------------- popups

_MARKER = r"^\d+\.$"
_DIVIDER = r"^(?:-+|—+)$"


def _is_skip(line: Column) -> Column:
    up = F.upper(line)
    return line.rlike(_MARKER) | line.rlike(_DIVIDER) | up.contains("VENDORS") | up.contains("MARKETPLACE")


def _pair_vendors(lines: Column, vtype: str) -> Column:
    """Fold a section's lines into (name, location) entries.

    A name is any line that is not a marker, divider or header; the line
    right after it is its location unless that line is one of those.
    """
    item = "struct<type:string,name:string,location:string>"
    init = F.struct(
        F.array().cast(f"array<{item}>").alias("items"), F.lit(None).cast("string").alias("pending")
    )

    def entry(name: Column, loc: Column) -> Column:
        return F.struct(F.lit(vtype).alias("type"), name.alias("name"), loc.alias("location"))

    def step(acc: Column, line: Column) -> Column:
        pending = acc["pending"]
        items = acc["items"]
        skip = _is_skip(line)
        new_items = (
            F.when(skip & pending.isNotNull(), F.array_append(items, entry(pending, F.lit(""))))
            .when(~skip & pending.isNotNull(), F.array_append(items, entry(pending, line)))
            .otherwise(items)
        )
        new_pending = F.when(skip | pending.isNotNull(), F.lit(None).cast("string")).otherwise(line)
        return F.struct(new_items.alias("items"), new_pending.alias("pending"))

    def finish(acc: Column) -> Column:
        return F.when(
            acc["pending"].isNotNull(), F.array_append(acc["items"], entry(acc["pending"], F.lit("")))
        ).otherwise(acc["items"])

    return F.aggregate(lines, init, step, finish)


def popup_vendors(popup_text: Column) -> Column:
    """Typed vendor entries of one popup, sectioned into my_vendor and marketplace."""
    lines = clean_lines(popup_text)
    idx = F.transform(lines, lambda s, i: F.struct(i.alias("i"), F.upper(s).alias("u")))
    my = F.get(F.transform(F.filter(idx, lambda x: x["u"].contains("MY VENDORS")), lambda x: x["i"]), 0)
    mkt = F.get(F.transform(F.filter(idx, lambda x: x["u"].contains("MARKETPLACE")), lambda x: x["i"]), 0)
    n = F.size(lines)

    def section(lo: Column, hi: Column) -> Column:
        """Lines with 0-based index in [lo, hi)."""
        return F.filter(lines, lambda s, i: (i >= lo) & (i < hi))

    both = F.concat(_pair_vendors(section(my + 1, mkt), "my_vendor"), _pair_vendors(section(mkt + 1, n), "marketplace"))
    only_mkt = _pair_vendors(section(mkt + 1, n), "marketplace")
    neither = _pair_vendors(section(F.lit(1), n), "marketplace")
    return F.when(my.isNotNull() & mkt.isNotNull(), both).when(mkt.isNotNull(), only_mkt).otherwise(neither)


def extract_popup_vendors(cards: DataFrame) -> DataFrame:
    vendors = popup_vendors(F.col("popup_text"))
    lead = F.regexp_extract(F.coalesce(F.col("popup_link"), F.lit("")), r"(?U)^\s*(\d+)", 1)
    count = F.when(lead != "", lead.try_cast("int"))
    return (
        cards.where(F.col("popup_text").isNotNull())
        .select("run", "pos", vendors.alias("vendors"), count.alias("link_count"))
        .select(
            "run",
            "pos",
            "vendors",
            F.when(F.coalesce("link_count", F.lit(0)) == 0, F.size("vendors"))
            .otherwise(F.col("link_count"))
            .cast("int")
            .alias("vendor_count"),
        )
    )


def popup_offers(cards: DataFrame) -> DataFrame:
    """One row per vendor in a card's popup: ``vendor``, ``location`` and the card's ``part_name``, if any."""
    listed = cards.select(first_nonblank_line(F.col("text")).alias("part_name"), F.explode(popup_vendors(F.col("popup_text"))).alias("v"))
    return listed.select(F.col("v.name").alias("vendor"), "v.location", "part_name")


# ------------------------------------------------------------ card fields

# CSS classes whose text fills a card field directly.
CARD_CLASSES = {
    "part_name": "part-name",
    "uom": "uom",
    "last_purchase_price": "last-purchase-price",
    "last_purchase_date": "last-purchase-date",
    "marketplace_price": "marketplace-price",
    "marketplace_price_date": "marketplace-price-date",
}
DATE_RE = r"(?U)^\d{1,2}-\w{3}-\d{4}$"
PRICE_HEADER_RE = "last purchase price|marketplace price"


def _after_colon(line: Column) -> Column:
    """Text after the first colon, stripped."""
    return strip_ws(F.regexp_extract(line, r"(?s)^[^:]*:(.*)$", 1))


def _line_value(lines: Column, pred, value) -> Column:
    """value(line, i) of the first line satisfying pred(line)."""
    hits = F.filter(F.transform(lines, lambda s, i: F.struct(s.alias("s"), i.alias("i"))), lambda x: pred(x["s"]))
    first = F.get(hits, 0)
    return F.when(first.isNotNull(), value(first["s"], first["i"]))


def _price_below(lines: Column, header: str) -> Column:
    """The first '₹' line under a ``header`` line, and the date on the line after it.

    A line belongs to the nearest price header among the three lines above it.
    """

    def nearest_header(i: Column) -> Column:
        above = F.slice(lines, F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3)))
        return F.try_element_at(F.filter(F.transform(above, F.lower), lambda s: s.rlike(PRICE_HEADER_RE)), F.lit(-1))

    priced = F.transform(
        lines,
        lambda s, i: F.struct(
            s.alias("price"), F.get(lines, i + 1).alias("next"), nearest_header(i).contains(header).alias("own")
        ),
    )
    hit = F.get(F.filter(priced, lambda x: x["own"] & x["price"].contains("₹")), 0)
    return F.struct(hit["price"].alias("price"), F.when(hit["next"].rlike(DATE_RE), hit["next"]).alias("date"))


def extract_cards(cards: DataFrame) -> DataFrame:
    """Typed part-card records: class-tagged text first, then line fallbacks.

    Each field that the class map left empty is filled from the lines on its own.
    """
    # Lines are read inside many lambdas below; pinned, they are split once per card.
    cards = cards.withColumn("_lines", pinned(clean_lines(F.col("text"))))
    lines = F.col("_lines")
    by = F.col("by_class")

    def cls(field: str) -> Column:
        v = collapse_ws(F.element_at(by, CARD_CLASSES[field]))
        return F.when(v != "", v)

    uom_line = _line_value(lines, lambda s: F.lower(s).startswith("uom") & s.contains(":"), lambda s, i: _after_colon(s))
    history = _line_value(lines, lambda s: F.lower(s) == "my purchase history", lambda s, i: F.get(lines, i + 1))
    hist_qty = F.when(history.contains("|"), strip_ws(F.substring_index(history, "|", 1)))
    hist_worth = F.when(history.contains("|"), strip_ws(F.substring_index(history, "|", -1)))

    def labelled(key: str) -> Column:
        return _line_value(
            lines,
            lambda s: F.lower(s).contains(key),
            lambda s, i: F.when(s.contains(":"), _after_colon(s)).otherwise(F.get(lines, i + 1)),
        )

    created = _line_value(
        lines,
        lambda s: F.lower(s).contains("created by"),
        lambda s, i: F.when(s.contains(":"), _after_colon(s)).otherwise(strip_ws(F.regexp_replace(s, "(?i)created by", ""))),
    )
    used = _line_value(lines, lambda s: F.lower(s).rlike(r"^used in\s*[(:]"), lambda s, i: s)
    uom_cls = cls("uom")
    uom_from_cls = F.when(uom_cls.contains(":"), _after_colon(uom_cls)).otherwise(uom_cls)
    last, market = _price_below(lines, "last purchase price"), _price_below(lines, "marketplace price")
    return cards.select(
        "run",
        "pos",
        "folder_path",
        F.coalesce(cls("part_name"), F.get(lines, 0)).alias("part_name"),
        F.coalesce(uom_from_cls, uom_line).alias("uom"),
        hist_qty.alias("my_purchase_history_qty"),
        hist_worth.alias("my_purchase_history_worth"),
        F.coalesce(cls("last_purchase_price"), last["price"]).alias("last_purchase_price"),
        F.coalesce(cls("last_purchase_date"), last["date"]).alias("last_purchase_date"),
        F.coalesce(cls("marketplace_price"), market["price"]).alias("marketplace_price"),
        F.coalesce(cls("marketplace_price_date"), market["date"]).alias("marketplace_price_date"),
        labelled("total demand").alias("total_demand"),
        labelled("immediate demand").alias("immediate_demand"),
        used.alias("used_in"),
        created.alias("created_by"),
    ).where(F.col("part_name").isNotNull())


def part_cards(cards: DataFrame) -> DataFrame:
    """Card fields plus popup vendors, first card per name within a folder visit."""
    fields = extract_cards(cards)
    vend = extract_popup_vendors(cards)
    firsts = first_seen_cards(cards).select("run", "pos")
    return (
        fields.join(firsts, ["run", "pos"], "left_semi")
        .join(vend, ["run", "pos"], "left")
        .withColumn("vendor_count", F.coalesce("vendor_count", F.lit(0)))
        .withColumn(
            "vendors",
            F.coalesce("vendors", F.array().cast("array<struct<type:string,name:string,location:string>>")),
        )
    )


def with_folder_tiles(cards: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add ``folder_expected``, the part count on the tile of each card's folder in the same run.

    Null where the run rendered no such tile; of several, the first one counts.
    """
    counted = profile_tiles(tiles).select("run", "pos", "expected").join(folder_paths(tiles), ["run", "pos"])
    per_folder = counted.groupBy("run", "folder_path").agg(F.min_by("expected", "pos").alias("folder_expected"))
    return cards.join(per_folder, ["run", "folder_path"], "left")


def cross_reference(parts: DataFrame, cards: DataFrame) -> DataFrame:
    """Extracted parts joined with rendered cards on the display name: images
    and extracted prices beside the rendered price and the vendor popup.

    Of each name, the first part by batch, stem and position and the first card
    by run and position count. Names found on one side only stay.
    """
    part = parts.groupBy("display_name").agg(
        F.min_by(F.struct("id", "images", "price_last_purchase", "price_market", "category_path"), F.struct("batch", "stem", "seq")).alias("p")
    )
    card = part_cards(cards).where("part_name is not null").groupBy(F.col("part_name").alias("display_name")).agg(
        F.min_by(F.struct("folder_path", "last_purchase_price", "vendors"), F.struct("run", "pos")).alias("c")
    )
    return part.join(card, "display_name", "full_outer").select(
        "display_name",
        "p.id",
        "p.images",
        F.col("p.price_last_purchase").alias("rpc_last_purchase"),
        F.col("p.price_market").alias("rpc_market"),
        "p.category_path",
        "c.folder_path",
        F.col("c.last_purchase_price").alias("card_last_purchase"),
        "c.vendors",
        F.col("p").isNotNull().alias("in_rpc"),
        F.col("c").isNotNull().alias("in_cards"),
    )
