"""Per-response decode jobs: token and dictionary tables, reference
resolution, dictionary classes, anchors, segments and the decode report.

A response keeps all of its tokens in one row (``tokens``, ``table``), so
resolving a reference is an array lookup within the row rather than a join,
and anchors and segments are array slices: none of these steps shuffles.
The relational ``tokens`` and ``dictionary`` tables are exploded from those
arrays for ad-hoc use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import gwt
from quarry.functions.classify import classify, classify_by, is_circuit, is_display_name
from quarry.functions.rpc import DETAIL_METHOD, LIST_METHOD
from quarry.functions.text import pinned, strip_ws

LOOK_BACK = 5


def decoded_responses(
    captures: DataFrame, type_signature: str = gwt.TYPE_SIGNATURE, keep: tuple[str, ...] = ()
) -> DataFrame:
    """(batch, stem, payload, error, tokens, table, tail) per captured response,
    plus the ``keep`` columns of ``captures``.

    The raw bodies are hashed on (batch, stem) first. What is extracted from
    them is joined to the catalog on these columns and is larger than they are.
    It also spreads a row group, which a scan can't split, over many tasks.
    """
    raw = captures.select("batch", "stem", "payload", "body", *keep).repartition("batch", "stem")
    d = gwt.decode(raw, "body", "_d", type_signature)
    return d.select(
        "batch",
        "stem",
        "payload",
        *keep,
        F.col("_d.error").alias("error"),
        F.col("_d.tokens").alias("tokens"),
        F.col("_d.table").alias("table"),
        F.col("_d.tail").alias("tail"),
    )


def profile_of(method: Column) -> Column:
    """Classification profile of a response by its request method."""
    return F.when(method == DETAIL_METHOD, F.lit("detail")).when(method == LIST_METHOD, F.lit("list")).otherwise(F.lit("parts"))


def token_rows(responses: DataFrame) -> DataFrame:
    """The token table: one row per stream token."""
    return (
        responses.select("batch", "stem", F.explode_outer("tokens").alias("t"))
        .where(F.col("t").isNotNull())
        .select("batch", "stem", "t.pos", "t.kind", "t.i", "t.d", "t.s")
    )


def dictionary_rows(responses: DataFrame) -> DataFrame:
    """The dictionary table: one row per string-table entry, 1-based."""
    return (
        responses.select("batch", "stem", F.posexplode_outer("table").alias("k", "value"))
        .where(F.col("k").isNotNull())
        .select("batch", "stem", (F.col("k") + 1).cast("int").alias("idx"), "value")
    )


def ref_of(t: Column, table: Column) -> Column:
    """The table string an int token refers to (1..len(table)), else null."""
    return F.when(
        (t["kind"] == "int") & (t["i"] >= 1) & (t["i"] <= F.size(table)),
        F.get(table, (t["i"] - 1).cast("int")),
    )


def _classify(s: Column, profile: str | Column) -> Column:
    return classify(s, profile) if isinstance(profile, str) else classify_by(s, profile)


def with_classes(responses: DataFrame, profile: str | Column) -> DataFrame:
    """Add ``classes`` (per table entry) and ``resolved`` tokens, each with the
    ``entry`` it refers to: its text ``ref``, its class ``cls`` and whether it
    names a part (``nm``) or is a circuit string (``cs``).  Every table entry is
    tested once; tokens look their entry up by index."""
    tested = F.transform(
        "table",
        lambda s: F.struct(
            s.alias("ref"), _classify(s, profile).alias("cls"), is_display_name(s).alias("nm"), is_circuit(s).alias("cs")
        ),
    )
    d = responses.withColumn("entries", pinned(tested))
    entries = F.col("entries")

    def resolve(t: Column) -> Column:
        refers = (t["kind"] == "int") & (t["i"] >= 1) & (t["i"] <= F.size(entries))
        entry = F.when(refers, F.get(entries, (t["i"] - 1).cast("int")))
        return F.struct(*[t[c].alias(c) for c in ("pos", "kind", "i", "d", "s")], entry.alias("entry"))

    return d.withColumn("classes", entries["cls"]).withColumn("resolved", pinned(F.transform("tokens", resolve))).drop("entries")


def resolve_token_rows(responses: DataFrame) -> DataFrame:
    """Token rows with the string each reference resolves to."""
    table = F.col("table")
    return responses.select(
        "batch", "stem", F.explode_outer(F.transform("tokens", lambda t: F.struct(t.alias("t"), ref_of(t, table).alias("ref")))).alias("x")
    ).where(F.col("x").isNotNull()).select(
        "batch",
        "stem",
        "x.t.pos",
        "x.t.kind",
        "x.t.i",
        "x.t.d",
        "x.t.s",
        F.col("x.ref").isNotNull().alias("is_ref"),
        "x.ref",
    )


def classify_dictionary_rows(responses: DataFrame, profile: str | Column) -> DataFrame:
    d = with_classes(responses, profile).withColumn("profile", F.lit(profile) if isinstance(profile, str) else profile)
    return d.select(
        "batch", "stem", "profile", F.posexplode_outer(F.arrays_zip("table", "classes")).alias("k", "e")
    ).where(F.col("k").isNotNull()).select(
        "batch",
        "stem",
        (F.col("k") + 1).cast("int").alias("idx"),
        F.col("e.table").alias("value"),
        F.col("e.classes").alias("class"),
        "profile",
    )


# ------------------------------------------------------------------ anchors


def _first_hits(d: DataFrame, flag: str, key: Callable[[Column], Column], out: str) -> DataFrame:
    """Add ``out``: the first resolved token per distinct ``key`` among tokens
    whose entry has ``flag`` set, in stream order, as array<struct<pos, key, name>>.

    Hits are sorted by (key, position) so that the first of each key is the
    one whose predecessor has another key: O(n log n) per response.
    """
    d = d.withColumn("_hits", pinned(F.filter("resolved", lambda t: t["entry"][flag])))
    d = d.withColumn(
        "_by_key",
        pinned(
            F.sort_array(
                F.transform("_hits", lambda t, k: F.struct(key(t).cast("string").alias("key"), k.alias("k")))
            )
        ),
    )
    by_key, hits = F.col("_by_key"), F.col("_hits")
    d = d.withColumn(
        "_firsts",
        pinned(
            F.sort_array(
                F.filter(
                    F.transform(
                        by_key,
                        lambda x, i: F.when(
                            (i == 0) | (F.get(by_key, i - 1)["key"] != x["key"]), x["k"]
                        ),
                    ),
                    lambda k: k.isNotNull(),
                )
            )
        ),
    )
    d = d.withColumn(
        out,
        pinned(
            F.transform(
                "_firsts",
                lambda k: F.struct(
                    F.get(hits, k)["pos"].alias("pos"),
                    key(F.get(hits, k)).cast("string").alias("key"),
                    strip_ws(F.get(hits, k)["entry"]["ref"]).alias("name"),
                    F.get(hits, k)["entry"]["ref"].alias("raw"),
                ),
            )
        ),
    )
    return d.drop("_hits", "_by_key", "_firsts")


def with_name_anchors(d: DataFrame, out: str = "anchors") -> DataFrame:
    """First reference per response to each display name, keyed by the
    untrimmed table text; ``name`` is the trimmed text."""
    return _first_hits(d, "nm", lambda t: t["entry"]["ref"], out)


def with_circuit_anchors(d: DataFrame, out: str = "anchors") -> DataFrame:
    """First reference per response to each circuit string, keyed by its
    table index; ``name`` is the trimmed circuit text."""
    return _first_hits(d, "cs", lambda t: t["i"], out)


def segments(resolved: Column, anchors: Column, look_back: int = 0) -> Column:
    """One segment per anchor: tokens from ``max(0, pos - look_back)`` up to the
    next anchor (exclusive) or the end of the stream.  Both arguments must be
    pinned columns, since they are read inside the lambda."""
    n = F.size(resolved)

    def seg(a: Column, k: Column) -> Column:
        start = F.greatest(a["pos"] - look_back, F.lit(0))
        end = F.coalesce(F.get(anchors, k + 1)["pos"], n)
        return F.struct(
            k.alias("seq"),
            a["pos"].alias("pos"),
            a["key"].alias("key"),
            a["name"].alias("name"),
            a["raw"].alias("raw"),
            F.slice(resolved, start + 1, F.greatest(end - start, F.lit(0))).alias("tokens"),
        )

    return F.transform(anchors, seg)


def exploded_segments(d: DataFrame, segs: Column, keep: list[str]) -> DataFrame:
    """One row per segment.  ``explode_outer`` plus a filter on its output keeps
    Spark from inferring a filter on the segment array and pushing that
    filter, with the whole decode expression, below the decode projections."""
    return d.select(*keep, F.explode_outer(segs).alias("g")).where(F.col("g").isNotNull()).select(*keep, "g.*")


def numbers(tokens: Column) -> Column:
    """Numeric tokens that are not string references, as doubles in order."""
    return F.transform(
        F.filter(tokens, lambda t: t["kind"].isin("int", "float") & t["entry"]["ref"].isNull()), lambda t: t["d"]
    )


def decode_report(responses: DataFrame, method: Column | None = None) -> DataFrame:
    """Per response: table and stream lengths, anchor counts, first tail
    items and warnings; rejected responses carry their error and null counts.

    With ``method`` (the request method per row), detail responses are
    judged by their circuit anchors ('no_circuit_info_anchors_found', and
    'used_string_table_fallback_for_parts' when bare circuit strings stand
    in) and all others by their display names ('no_display_names_found').
    Without it, a response warns only when it has neither kind of anchor.
    """
    d = responses.withColumn("_detail", (method == DETAIL_METHOD) if method is not None else F.lit(None).cast("boolean"))
    d = with_classes(d, "parts")
    d = with_circuit_anchors(with_name_anchors(d, "_names"), "_circuits")
    ok = F.col("error").isNull()
    d = d.select(
        "batch",
        "stem",
        "_detail",
        ok.alias("ok"),
        "error",
        F.size("table").alias("string_table_len"),
        F.size("tokens").alias("primitive_len"),
        F.size("_names").alias("display_name_count"),
        F.size("_circuits").alias("circuit_anchor_count"),
        F.exists("table", is_circuit).alias("_bare_circuits"),
        F.transform(
            F.slice("tail", 1, 5),
            lambda t: F.coalesce(t["s"], t["i"].cast("string"), t["d"].cast("string"), t["kind"]),
        ).alias("tail_preview"),
    )
    counts = ["string_table_len", "primitive_len", "display_name_count", "circuit_anchor_count"]
    no_names = F.col("display_name_count") == 0
    no_circuits = F.col("circuit_anchor_count") == 0
    detail = F.col("_detail")
    warnings = F.array(
        F.when(detail.isNull() & no_names & no_circuits, F.lit("no_anchors_found")),
        F.when(detail & no_circuits, F.lit("no_circuit_info_anchors_found")),
        F.when(detail & no_circuits & F.col("_bare_circuits"), F.lit("used_string_table_fallback_for_parts")),
        F.when(~detail & no_names, F.lit("no_display_names_found")),
    )
    return d.select(
        "batch",
        "stem",
        "ok",
        "error",
        *[F.when(F.col("ok"), F.col(c)).alias(c) for c in counts],
        "tail_preview",
        F.when(F.col("ok"), F.filter(warnings, lambda w: w.isNotNull())).otherwise(F.array().cast("array<string>")).alias("warnings"),
    )
