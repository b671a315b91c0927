"""Indent (material requisition) extraction from detail and list responses.

A detail response holds one line per *circuit string* (``#~#``-delimited
text with system, part, supply type, quantities, remarks and dates).  Each
line's segment runs from five tokens before its circuit reference up to the
next one, so segments overlap.  Attributes come from the classes of the
table strings the segment references; net amount, tax and total are found
among its unlabelled numbers.  List responses give indent ids (two 32-bit
words after each ``java.lang.Long`` marker) and per-page summaries.

All of this stays inside one response's row: no step shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import rpc
from quarry.functions.ranking import bucketed_rank
from quarry.functions.classify import CIRCUIT_SEP, classify, is_circuit
from quarry.functions.text import iso_date, pinned, plain_number, strip_ws
from quarry.operators import decode as D
from quarry.operators.captures import attach_catalog, route_captures

LOOK_BACK = 5
# Sales-tax rates tried, in order.
GST_RATES = (0.05, 0.12, 0.18, 0.28)
MAX_INDENT_ID = 9_999_999_999
STRING_LITERAL = r'"(?:[^"\\]|\\.)*+"'

# Circuit string fields by position; 3, 4 and 9 carry flags that are dropped.
CIRCUIT_TEXT = {0: "circuit_system", 1: "circuit_part_name", 2: "supply_type", 10: "remarks",
                11: "indent_date", 12: "required_date"}
CIRCUIT_QTY = {5: "indent_qty", 6: "approved_qty", 7: "dispatched_qty", 8: "remaining_qty"}
CIRCUIT_COLUMNS = (
    "circuit_system", "circuit_part_name", "supply_type", "indent_qty", "approved_qty",
    "dispatched_qty", "remaining_qty", "remarks", "indent_date", "required_date",
)

LINE_COLUMNS = (
    *CIRCUIT_COLUMNS, "part_category", "part_category_alt", "uom", "vendor_name", "vendor_location",
    "po_references", "progress_refs", "j_indent_refs", "status", "images", "person_names", "dates",
    "amount", "gst_amount", "total_amount", "circuit_raw",
)


def circuit_fields(raw: Column) -> Column:
    """Struct of the circuit columns of one circuit string.  Blank or missing
    fields are null; a quantity that is not a decimal number is null."""
    parts = F.split(raw, CIRCUIT_SEP)
    fields = {}
    for k, name in {**CIRCUIT_TEXT, **CIRCUIT_QTY}.items():
        v = strip_ws(F.get(parts, k))
        if k in CIRCUIT_QTY:
            fields[name] = plain_number(v)
        else:
            fields[name] = F.when(v != "", v)
    return F.struct(*[fields[c].alias(c) for c in CIRCUIT_COLUMNS])


def circuit_lines(captures: DataFrame) -> DataFrame:
    """Every distinct double-quoted string of a body with at least four
    ``#~#`` delimiters, split into the circuit columns; ``circuit_raw`` is the whole string, untrimmed."""
    lits = F.regexp_extract_all(F.coalesce(F.col("body"), F.lit("")), F.lit(STRING_LITERAL), 0)
    raw = captures.select("batch", "stem", F.explode(F.array_distinct(lits)).alias("lit")).select(
        "batch", "stem", F.get(F.from_json(F.concat(F.lit("["), F.col("lit"), F.lit("]")), "array<string>"), 0).alias("circuit_raw")
    )
    return (
        raw.where(F.col("circuit_raw").isNotNull() & is_circuit(F.col("circuit_raw")))
        .distinct()
        .select("batch", "stem", "circuit_raw", circuit_fields(F.col("circuit_raw")).alias("c"))
        .select("batch", "stem", "circuit_raw", "c.*")
    )


# -------------------------------------------------------------- segments


def indent_segments(responses: DataFrame, look_back: int = LOOK_BACK, fallback: bool = False) -> DataFrame:
    """One row per circuit anchor: (batch, stem, seq, pos, key, name, raw,
    n_table, tokens, fallback), the segment spanning ``look_back`` tokens
    before its anchor.

    With ``fallback``, a decoded response without anchors instead gives one
    row per distinct circuit string of its table, in table order, with no
    tokens, so that both kinds of line come from one pass over the rows.
    """
    d = D.with_circuit_anchors(D.with_classes(responses, "detail"))
    segs = D.segments(F.col("resolved"), F.col("anchors"), look_back)
    if fallback:
        empty = F.slice(F.col("resolved"), 1, 0)
        bare = F.transform(
            F.array_distinct(F.filter("table", is_circuit)),
            lambda raw, k: F.struct(
                k.alias("seq"), F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("key"),
                strip_ws(raw).alias("name"), raw.alias("raw"), empty.alias("tokens"),
            ),
        )
        segs = F.when(F.size("anchors") > 0, segs).when(F.col("error").isNull(), bare)
    d = d.withColumn("segs", segs).withColumn("n_table", F.size("table"))
    d = d.withColumn("fallback", F.size("anchors") == 0)
    return D.exploded_segments(d, F.col("segs"), ["batch", "stem", "n_table", "fallback"])


def _refs(tokens: Column, cls: str) -> Column:
    return F.transform(F.filter(tokens, lambda t: t["entry"]["cls"] == cls), lambda t: t["entry"]["ref"])


def indent_attributes(tokens: Column) -> Column:
    """Six ordered distinct lists, the first unit, vendor, location, status
    and supply type, and the first two distinct categories."""
    cats = F.array_distinct(_refs(tokens, "category"))
    return F.struct(
        F.get(cats, 0).alias("part_category"),
        F.get(cats, 1).alias("part_category_alt"),
        F.get(_refs(tokens, "unit"), 0).alias("uom"),
        F.get(_refs(tokens, "vendor"), 0).alias("vendor_name"),
        F.get(_refs(tokens, "location"), 0).alias("vendor_location"),
        F.array_distinct(_refs(tokens, "po_ref")).alias("po_references"),
        F.array_distinct(_refs(tokens, "progress_ref")).alias("progress_refs"),
        F.array_distinct(_refs(tokens, "indent_ref")).alias("j_indent_refs"),
        F.get(_refs(tokens, "status"), 0).alias("status"),
        F.get(_refs(tokens, "supply_type"), 0).alias("seg_supply_type"),
        F.array_distinct(_refs(tokens, "image")).alias("images"),
        F.array_distinct(_refs(tokens, "person")).alias("person_names"),
        F.array_distinct(_refs(tokens, "date")).alias("dates"),
    )


def amounts(tokens: Column, n_table: Column) -> Column:
    """Unlabelled numbers of a segment: over 1 and not equal to a whole
    number in 1..n_table (which would read as a table reference)."""
    nums = F.filter(tokens, lambda t: t["kind"].isin("int", "float") & t["entry"]["ref"].isNull())
    vals = F.transform(nums, lambda t: t["d"])
    return F.filter(vals, lambda v: (v > 1.0) & ~((v == F.floor(v)) & (v >= 1) & (v <= n_table)))


def _tolerance(target: Column, floor: float, rel: float) -> Column:
    return F.greatest(F.lit(floor), target * rel)


def _nearest(values: Column, ordered: Column, target: Column) -> Column:
    """The value closest to ``target``, by binary search; of two equally close
    ones the first in ``values``.  ``ordered`` holds the same values ascending
    and without repeats."""
    n = F.size(ordered)

    def halve(range_: Column, _: Column) -> Column:
        low, high = range_["low"], range_["high"]
        middle = F.shiftright(low + high, 1)
        below = F.get(ordered, middle) < target
        return F.when(
            low < high, F.struct(F.when(below, middle + 1).otherwise(low).alias("low"), F.when(below, high).otherwise(middle).alias("high"))
        ).otherwise(range_)

    steps = F.sequence(F.lit(0), F.ceil(F.log2(n + 1)).cast("int"))
    first_above = F.aggregate(steps, F.struct(F.lit(0).alias("low"), n.alias("high")), halve)["low"]

    def closer(around: Column) -> Column:
        below, above = around["below"], around["above"]
        gap = (target - below) - (above - target)
        earlier = F.array_position(values, below) < F.array_position(values, above)
        return F.when(above.isNull() | (gap < 0) | ((gap == 0) & earlier), below).otherwise(F.coalesce(above, below))

    # A list of one keeps the search from being repeated for every use of its result.
    around = F.transform(F.array(first_above), lambda k: F.struct(F.when(k > 0, F.get(ordered, k - 1)).alias("below"), F.get(ordered, k).alias("above")))
    return F.get(F.transform(around, lambda x: F.when(x["below"].isNull(), x["above"]).otherwise(closer(x))), 0)


def _first_sum(ordered: Column, top: Column) -> Column:
    """The first pair u <= v below the largest value that sums to it, with two
    pointers: as u grows, the smallest v that is large enough falls."""
    last = F.size(ordered) - 2
    tolerance = _tolerance(top, 0.05, 0.001)

    def excess(i: Column, j: Column) -> Column:
        return F.get(ordered, i) + F.get(ordered, j) - top

    def step(s: Column, _: Column) -> Column:
        i, j = s["i"], s["j"]
        partner = F.greatest(i, j)
        hit = (partner <= last) & (F.abs(excess(i, partner)) < tolerance)
        return (
            F.when(s["hit"] | (i > last), s)
            .when((j > i) & (excess(i, j - 1) > -tolerance), F.struct(i.alias("i"), (j - 1).alias("j"), F.lit(False).alias("hit")))
            .when(hit, F.struct(i.alias("i"), partner.alias("j"), F.lit(True).alias("hit")))
            .otherwise(F.struct((i + 1).alias("i"), j.alias("j"), F.lit(False).alias("hit")))
        )

    start = F.struct(F.lit(0).alias("i"), (last + 1).alias("j"), F.lit(False).alias("hit"))
    return F.aggregate(
        F.sequence(F.lit(0), 2 * F.size(ordered)),
        start,
        step,
        lambda s: F.when(s["hit"], F.struct(F.get(ordered, s["i"]).alias("lo"), F.get(ordered, s["j"]).alias("hi"))),
    )


def with_tax(d: DataFrame, vals: str = "amounts") -> DataFrame:
    """Add ``amount``, ``gst_amount``, ``total_amount`` and ``tax_tier``
    (1-4, null without candidates) from the numbers in column ``vals``.

    1. the first A (ascending) and rate with values near A*r and A*(1+r);
    2. the first A and rate with a value near A*(1+r) other than A;
    3. with three or more distinct values, the first pair u <= v below the
       largest T with u + v near T;
    4. otherwise only the largest value, as total.

    Values are searched in order, and a tier is tried only if the ones before
    it found nothing.
    """
    rates = F.array(*[F.lit(r) for r in GST_RATES])
    d = d.withColumn("_u", pinned(F.array_sort(F.array_distinct(F.col(vals)))))
    a, u = F.col(vals), F.col("_u")
    n = F.size(u)

    def near(target: Column) -> Column:
        """The value nearest to ``target``, if it is near enough."""
        found = F.transform(F.array(_nearest(a, u, target)), lambda v: F.when(F.abs(v - target) < _tolerance(target, 0.01, 0.005), v))
        return F.get(found, 0)

    def first_match(match) -> Column:
        """The first amount and rate for which ``match`` gives a tax and total."""
        tried = F.transform(u, lambda x: F.transform(rates, lambda r: F.struct(x.alias("a"), match(x, r).alias("m"))))
        return F.get(F.filter(F.flatten(tried), lambda c: c["m"]["total"].isNotNull()), 0)

    def with_tax_line(x: Column, r: Column) -> Column:
        tax = near(x * r)
        total = F.when(tax.isNotNull(), near(x * r + x))
        return F.struct(tax.alias("tax"), total.alias("total"))

    def total_only(x: Column, r: Column) -> Column:
        total = near(x * (1 + r))
        return F.struct(F.when(total != x, total).alias("total"))

    t1, t2, t3 = F.col("_t1"), F.col("_t2"), F.col("_t3")
    top = F.get(u, n - 1)
    d = d.withColumn("_t1", pinned(first_match(with_tax_line)))
    d = d.withColumn("_t2", pinned(F.when(t1.isNull(), first_match(total_only))))
    d = d.withColumn("_t3", pinned(F.when(t1.isNull() & t2.isNull() & (n >= 3), _first_sum(u, top))))
    tier = F.when(t1.isNotNull(), 1).when(t2.isNotNull(), 2).when(t3.isNotNull(), 3).when(n > 0, 4)
    return d.select(
        "*",
        F.coalesce(t1["a"], t2["a"], t3["hi"]).alias("amount"),
        F.coalesce(t1["m"]["tax"], t3["lo"]).alias("gst_amount"),
        F.coalesce(t1["m"]["total"], t2["m"]["total"], top).alias("total_amount"),
        tier.alias("tax_tier"),
    ).drop("_u", "_t1", "_t2", "_t3")


def lines_from_segments(segs: DataFrame) -> DataFrame:
    """Indent lines from circuit segments: circuit fields, attributes, tax."""
    s = segs.select(
        "batch", "stem", "seq", "fallback", F.col("pos").alias("anchor_pos"), F.col("raw").alias("circuit_raw"),
        circuit_fields(F.col("raw")).alias("c"),
        indent_attributes(F.col("tokens")).alias("a"),
        pinned(amounts(F.col("tokens"), F.col("n_table"))).alias("amounts"),
    )
    s = with_tax(s)
    return s.select(
        "batch", "stem", "seq", "anchor_pos",
        *[F.col(f"c.{c}").alias(c) for c in CIRCUIT_COLUMNS if c != "supply_type"],
        F.coalesce(F.col("a.seg_supply_type"), F.col("c.supply_type")).alias("supply_type"),
        "a.part_category", "a.part_category_alt", "a.uom", "a.vendor_name", "a.vendor_location",
        "a.po_references", "a.progress_refs", "a.j_indent_refs", "a.status", "a.images",
        "a.person_names", "a.dates", "amount", "gst_amount", "total_amount", "tax_tier", "circuit_raw", "fallback",
    )


def detail_captures(captures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Captures of detail requests per batch (the whole batch when none is
    tagged as such in the catalog)."""
    routed = route_captures(captures, catalog, rpc.DETAIL_METHOD)
    return captures.join(routed, ["batch", "stem"], "left_semi")


def extract_indent_lines(captures: DataFrame, catalog: DataFrame, type_signature: str | None = None) -> DataFrame:
    """The whole indent job: route, decode, segment, extract, reconcile tax,
    fall back to bare circuit strings, and attach each line's indent id."""
    kwargs = {"type_signature": type_signature} if type_signature else {}
    responses = D.decoded_responses(detail_captures(captures, catalog), **kwargs)
    return lines_from_responses(responses, captures, catalog)


def lines_from_responses(responses: DataFrame, captures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Indent lines of decoded detail responses with each line's indent id."""
    lines = lines_from_segments(indent_segments(responses, fallback=True))
    ids = attach_catalog(captures, catalog).select("batch", "stem", "indent_id")
    return lines.join(ids, ["batch", "stem"], "left")


# ------------------------------------------------------------ current state


def _response_age(batch: str = "batch", stem: str = "stem") -> Column:
    """Orders responses by the time and number in their stem, then by batch."""
    number = [F.get(F.split(stem, "_"), k).try_cast("bigint") for k in (0, 1)]
    return F.struct(number[0].alias("at"), number[1].alias("n"), F.col(batch).alias("batch"), F.col(stem).alias("stem"))


def latest_lines(lines: DataFrame) -> DataFrame:
    """The lines of each indent's latest response; lines without an indent id are left out.

    An indent that is captured again is replaced, never added to.
    """
    dated = lines.where("indent_id is not null")
    latest = dated.groupBy("indent_id").agg(F.max(_response_age()).alias("r")).select("indent_id", "r.batch", "r.stem")
    return dated.join(latest, ["indent_id", "batch", "stem"], "left_semi")


IS_OPEN = "coalesce(remaining_qty > 0, false)"


def indent_status(lines: DataFrame) -> DataFrame:
    """Lines, open lines, next required date and total amount of every indent, by its latest response."""
    due = F.when(F.expr(IS_OPEN), iso_date(F.col("required_date")))
    return latest_lines(lines).groupBy("indent_id", "stem").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.expr(IS_OPEN)).alias("open_lines"),
        F.min(due).alias("next_required_date"),
        F.sum("total_amount").alias("total_amount"),
    )


def open_materials(lines: DataFrame) -> DataFrame:
    """Open quantity per material and unit over all indents, by their latest responses."""
    return latest_lines(lines).where(IS_OPEN).groupBy("circuit_system", "circuit_part_name", "uom").agg(
        F.sum("remaining_qty").alias("open_qty"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("indent_id").alias("indents"),
        F.min(iso_date(F.col("required_date"))).alias("next_required_date"),
    )


# -------------------------------------------------------------- list pages


def list_captures(captures: DataFrame, catalog: DataFrame) -> DataFrame:
    routed = route_captures(captures, catalog, rpc.LIST_METHOD)
    return captures.join(routed, ["batch", "stem"], "left_semi")


def with_list_ids(responses: DataFrame) -> DataFrame:
    """Add ``indent_ids``: after each token equal to the index of a
    ``java.lang.Long`` table entry, the next two ints as unsigned high and
    low words; values in 1..9,999,999,999, distinct, in stream order."""
    d = responses.withColumn(
        "_long_idx",
        pinned(
            F.filter(
                F.transform("table", lambda s, k: F.when(s.contains("java.lang.Long"), (k + 1).cast("double"))),
                lambda k: k.isNotNull(),
            )
        ),
    )
    toks, idx = F.col("tokens"), F.col("_long_idx")
    n = F.size(toks)
    mask = F.lit(0xFFFFFFFF).cast("bigint")

    def value(i: Column) -> Column:
        hi = F.get(toks, i + 1)["i"].bitwiseAND(mask)
        lo = F.get(toks, i + 2)["i"].bitwiseAND(mask)
        return F.shiftleft(hi, 32).bitwiseOR(lo)

    starts = F.filter(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
        lambda i: (n >= 3)
        & F.get(toks, i)["kind"].isin("int", "float")
        & F.array_contains(idx, F.get(toks, i)["d"])
        & (F.get(toks, i + 1)["kind"] == "int")
        & (F.get(toks, i + 2)["kind"] == "int"),
    )
    vals = F.filter(F.transform(starts, value), lambda v: (v >= 1) & (v <= MAX_INDENT_ID))
    return d.withColumn("indent_ids", pinned(F.array_distinct(vals))).drop("_long_idx")


def list_summary(responses: DataFrame) -> DataFrame:
    """Per list response, in table order: indent, PO and progress references
    (repeats kept), categories, vendors and dates (distinct), ids, counts."""
    d = with_list_ids(responses).where(F.col("error").isNull())
    d = d.withColumn("_cls", pinned(F.transform("table", lambda s: classify(s, "list"))))
    zipped = F.arrays_zip(F.col("table").alias("s"), F.col("_cls").alias("c"))

    def of(cls: str) -> Column:
        return F.transform(F.filter(zipped, lambda e: e["c"] == cls), lambda e: e["s"])

    return d.select(
        "batch", "stem",
        of("indent_ref").alias("j_indent_refs"),
        of("po_ref").alias("po_references"),
        of("progress_ref").alias("progress_refs"),
        F.array_distinct(of("category")).alias("part_categories"),
        F.array_distinct(of("vendor")).alias("vendors"),
        F.array_distinct(of("date")).alias("dates"),
        "indent_ids",
        F.size("table").alias("string_table_len"),
        F.size("tokens").alias("primitive_len"),
        F.size(of("indent_ref")).alias("j_ref_count"),
        F.size("indent_ids").alias("indent_id_count"),
    )


def detail_worklist(listed: DataFrame, catalog: DataFrame, headers: DataFrame) -> DataFrame:
    """Listed indent ids without a detail catalog entry, ascending, as new
    catalog rows: dump ``detail_<id>``, encoded id and request text.

    ``listed`` has ``indent_id`` (bigint); ``headers`` is one row with
    ``base_url``, ``permutation`` and ``service`` for the request text.
    """
    ids = listed.select("indent_id").distinct().withColumn("encoded", rpc.encode_long(F.col("indent_id")))
    have = catalog.where(
        (F.col("method") == rpc.DETAIL_METHOD) & F.col("indent_id").isNotNull() & (F.col("indent_id") != "")
    ).select(F.col("indent_id").alias("encoded")).distinct()
    todo = ids.join(have, "encoded", "left_anti")
    ranked = bucketed_rank(todo, [], "indent_id", "ord")
    # ``headers`` is a single row at most; without one the request text is null.
    return ranked.join(F.broadcast(headers.limit(1)), F.lit(True), "left").select(
        (F.col("ord") - 1).cast("bigint").alias("ord"),
        F.col("indent_id").alias("listed_id"),
        F.concat(F.lit("detail_"), F.col("indent_id").cast("string")).alias("dump"),
        rpc.detail_payload(F.col("base_url"), F.col("permutation"), F.col("service"), F.col("encoded")).alias("payload"),
        F.lit(rpc.DETAIL_METHOD).alias("method"),
        F.col("encoded").alias("indent_id"),
        F.lit("built_from_list").alias("source"),
    )


def list_requests(pages: DataFrame, headers: DataFrame, page_size: int) -> DataFrame:
    """Request text for every list page ``offset``; null where no header is known."""
    return pages.join(F.broadcast(headers.limit(1)), F.lit(True), "left").select(
        "offset",
        F.lit(rpc.LIST_METHOD).alias("method"),
        rpc.list_payload(F.col("base_url"), F.col("permutation"), F.col("service"), F.col("offset"), page_size).alias("payload"),
    )
