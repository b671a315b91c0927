"""Decoding of GWT-RPC response bodies with Spark SQL expressions.

A response body is ``//OK`` followed by a JavaScript array literal: the
serialised object stream (ints, floats, quoted strings), then a nested list
of strings (the *string table*, referenced 1-based by ints in the stream),
then trailing flags.  Large responses are split into chunks joined with
``].concat([...], ...)`` or chained ``.concat([...])`` calls.

Everything here works inside one row: the body is lexed with a single
``regexp_extract_all``, which takes a run of numbers or of strings as one
lexeme; a fold over the few structural lexemes (brackets, parentheses,
``concat``) assigns every run to the list that owns it after the chunks are
flattened; the root list's items are then split into stream, string table and
tail, and only there into single values.  No response is ever spread over rows,
so decoding needs no shuffle.

The decoded value of a response is a struct:

``error``   null, ``'exception'`` (``//EX``), or ``'malformed'``.
``tokens``  array<struct<pos:int, kind:string, i:bigint, d:double, s:string>>,
            kinds ``int``, ``float``, ``string``, ``bool``, ``null``, ``list``.
``table``   array<string>, the string table (entry ``k`` has index ``k+1``).
``tail``    the items after the table, as tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import WS_CHARS, pinned, strip_ws

STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"' + r"|'[^'\\]*+(?:\\.[^'\\]*+)*+'"
NUMBER = r"[+-]?(?:0[xX][0-9a-fA-F]+|(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)"
BETWEEN = r"[\s,]+"
# Lexemes of a response body, in priority order: runs of double- or
# single-quoted strings, runs of numbers, brackets and parentheses, words, and
# any other visible character (which makes the body malformed).  Commas and dots
# separate.  Possessive repeats keep long runs off the matcher's call stack.
LEXEME = (
    rf"(?:{STRING})(?:{BETWEEN}(?:{STRING}))*+"
    rf"|(?>{NUMBER})(?:{BETWEEN}(?>{NUMBER}))*+"
    r"|[\[\](){}]"
    r"|[A-Za-z_$][\w$]*"
    r"|[^\s,.]"
)
NUMBER_START = r"^[+-]?\.?\d"

# Type-signature cells of a string table: a dotted class name and a checksum.
# Only the end of the package name is matched, so that long words are read once.
TYPE_SIGNATURE = r"[A-Za-z_$]\d*+\.[\w$]++;?/"
LONG_CELL = 80

TOKEN_TYPE = "struct<pos:int,kind:string,i:bigint,d:double,s:string>"
JSON_STRING_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}

SCALARS = ("s", "n", "f", "b", "z")


def _code(x: Column) -> Column:
    """One-letter code of a lexeme."""
    return (
        F.when(x.startswith('"') | x.startswith("'"), F.lit("s"))
        .when(x.isin("[", "]", "(", ")"), x)
        .when(x.rlike(NUMBER_START), F.lit("n"))
        .when(x.isin("Infinity", "NaN"), F.lit("f"))
        .when(x == "concat", F.lit("c"))
        .when(x.isin("true", "false"), F.lit("b"))
        .when(x == "null", F.lit("z"))
        .otherwise(F.lit("x"))
    )


def decode_string_literal(lexeme: Column) -> Column:
    """Text of a quoted string lexeme, with JSON and JSON5 escapes decoded."""
    inner = F.substring(lexeme, F.lit(2), F.length(lexeme) - 2)
    fixed = F.regexp_replace(lexeme, r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    parsed = F.get(
        F.from_json(F.concat(F.lit("["), fixed, F.lit("]")), "array<string>", JSON_STRING_OPTIONS), 0
    )
    return F.when(~lexeme.contains("\\"), inner).otherwise(parsed)


def _strings(run: Column) -> Column:
    """Texts of the quoted strings in a run."""
    return F.transform(F.regexp_extract_all(run, F.lit(STRING), 0), decode_string_literal)


def _is_hex(x: Column) -> Column:
    return x.contains("x") | x.contains("X")


def _is_float(x: Column) -> Column:
    """Whether a number has a dot or an exponent."""
    return x.contains(".") | ((x.contains("e") | x.contains("E")) & ~_is_hex(x))


def _int_value(x: Column) -> Column:
    sign = F.when(x.startswith("-"), F.lit(-1)).otherwise(F.lit(1)).cast("bigint")
    hex_val = F.conv(F.regexp_replace(F.lower(x), r"^[+-]?0x", ""), 16, 10).try_cast("bigint") * sign
    return F.coalesce(x.try_cast("bigint"), F.when(_is_hex(x), hex_val))


def _events(codes: Column) -> Column:
    """The structural lexemes: their index ``i`` and code ``c``."""
    return F.filter(
        F.transform(codes, lambda c, i: F.struct(i.alias("i"), c.alias("c"))),
        lambda e: e["c"].isin("[", "]", "(", ")", "c"),
    )


def _structure(codes: Column, events: Column) -> Column:
    """Fold over structural lexemes: owner list of each run of lexemes.

    Returns struct(err, root, owners array<int>), where ``owners[k]`` is the list that owns the lexemes before event ``k``
    (-2 outside any list).  A list is identified by the lexeme index of its
    opening bracket; concat argument lists and bare concat arguments belong to
    the list being extended.  A later argument that holds only strings is the
    string table and stays a list of its own.
    """
    frame_t = "struct<k:string,id:int>"
    init = F.struct(
        F.array().cast(f"array<{frame_t}>").alias("stack"),
        F.lit(-1).alias("lc"),
        F.lit(-9).alias("lcp"),
        F.lit(-9).alias("cp"),
        F.lit(-1).alias("root"),
        F.lit(False).alias("err"),
        F.array().cast("array<int>").alias("owners"),
    )

    def frame(k: str, ident: Column) -> Column:
        return F.struct(F.lit(k).alias("k"), ident.cast("int").alias("id"))

    def step(acc: Column, e: Column) -> Column:
        stack, lc, lcp, cp, root, err = acc["stack"], acc["lc"], acc["lcp"], acc["cp"], acc["root"], acc["err"]
        depth = F.size(stack)
        top = F.get(stack, depth - 1)
        i, c = e["i"], e["c"]
        rest = F.slice(codes, i + 2, F.size(codes))
        is_table = (F.get(codes, i - 1) != "(") & (F.get(rest, 0) == "s") & F.forall(
            F.slice(rest, 1, F.greatest(F.array_position(rest, "]") - 1, F.lit(0)).cast("int")), lambda x: x == "s"
        )
        popped = F.slice(stack, 1, F.greatest(depth - 1, F.lit(0)))
        new_stack = (
            F.when(
                c == "[",
                F.array_append(
                    stack, F.when((top["k"] == "C") & ~is_table, frame("A", top["id"])).otherwise(frame("L", i))
                ),
            )
            .when(c == "(", F.array_append(stack, frame("C", lc)))
            .when(c.isin("]", ")"), popped)
            .otherwise(stack)
        )
        bad = (
            F.when(c == "[", (depth == 0) & (root >= 0))
            .when(c == "]", top.isNull() | (top["k"] == "C"))
            .when(c == ")", top.isNull() | (top["k"] != "C"))
            .when(c == "c", (lcp != i - 1) | (lc < 0))
            .when(c == "(", cp != i - 1)
            .otherwise(F.lit(False))
        )
        new_lc = (
            F.when(c == "]", F.when(top["k"] == "L", top["id"]).otherwise(F.lit(-1)))
            .when(c == ")", top["id"])
            .otherwise(lc)
        )
        new_lcp = F.when(c.isin("]", ")"), i).otherwise(lcp)
        new_cp = F.when(c == "c", i).otherwise(cp)
        new_root = F.when((c == "[") & (root < 0), i).otherwise(root)
        owner = F.coalesce(top["id"], F.lit(-2))
        return F.struct(
            new_stack.alias("stack"),
            new_lc.cast("int").alias("lc"),
            new_lcp.cast("int").alias("lcp"),
            new_cp.cast("int").alias("cp"),
            new_root.cast("int").alias("root"),
            (err | F.coalesce(bad, F.lit(True))).alias("err"),
            F.array_append(acc["owners"], owner.cast("int")).alias("owners"),
        )

    def result(acc: Column) -> Column:
        err = acc["err"] | (F.size(acc["stack"]) > 0) | (acc["root"] < 0)
        return F.struct(err.alias("err"), acc["root"].alias("root"), acc["owners"].alias("owners"))

    # Built by the fold itself: fields taken from its result would each run the whole fold.
    return F.aggregate(events, init, step, result)


def _owner_per_lexeme(n: Column, events: Column, owners: Column) -> Column:
    """The list that owns each lexeme. After the last event of a well-formed body no list is open."""
    m = F.size(events)
    first = F.get(events, 0)["i"]
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(m - 1, F.lit(0))),
        lambda k: F.array_repeat(
            F.coalesce(F.get(owners, k + 1), F.lit(-2)),
            F.coalesce(F.get(events, k + 1)["i"], n) - F.get(events, k)["i"],
        ),
    )
    return F.when(
        m > 0, F.concat(F.array_repeat(F.lit(-2), first), F.flatten(runs))
    ).otherwise(F.array_repeat(F.lit(-2), n))


def _is_table_cell(s: Column, type_signature: str) -> Column:
    return (F.length(s) > LONG_CELL) | s.startswith("http://") | s.startswith("https://") | s.rlike(type_signature)


def _value(kind: str | Column, i: Column | None = None, d: Column | None = None, s: Column | None = None) -> Column:
    def typed(x: Column | None, name: str) -> Column:
        return (F.lit(None) if x is None else x).cast(name)

    return F.struct(
        (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"),
        typed(i, "bigint").alias("i"),
        typed(d, "double").alias("d"),
        typed(s, "string").alias("s"),
    )


def _number(x: Column) -> Column:
    return F.when(_is_float(x), _value("float", d=x.try_cast("double"))).otherwise(_value("int", i=_int_value(x)))


def _values(e: Column) -> Column:
    """The values of one item: those of a run, or a single word or list."""
    c, x = e["c"], e["x"]
    return (
        F.when(c == "n", F.transform(F.split(x, BETWEEN), _number))
        .when(c == "s", F.transform(_strings(x), lambda s: _value("string", s=s)))
        .when(c == "f", F.array(_value("float", d=x.try_cast("double"))))
        .when(c == "b", F.array(_value("bool", i=F.when(x == "true", 1).otherwise(0), s=x)))
        .when(c == "z", F.array(_value("null")))
        .otherwise(F.array(_value("list")))
    )


def _tokens(items: Column) -> Column:
    """All values of the items, numbered in order."""
    return F.transform(
        F.flatten(F.transform(items, _values)),
        lambda v, k: F.struct(
            k.alias("pos"),
            v["kind"].alias("kind"),
            v["i"].alias("i"),
            F.coalesce(v["d"], F.when(v["kind"] == "int", v["i"].cast("double"))).alias("d"),
            v["s"].alias("s"),
        ),
    )


def _is_scalar(e: Column) -> Column:
    return e["c"].isin(*SCALARS)


def _opens_list(e: Column) -> Column:
    """True for a bracket that opens a list of its own (not a concat argument)."""
    return (e["c"] == "[") & (e["o"] == e["j"])


def _scored_candidate(c: Column) -> Column:
    all_str = ~c["nested"] & F.forall(c["cells"], lambda x: x["c"] == "s")
    strings = F.when(all_str, F.flatten(F.transform(c["cells"], lambda x: _strings(x["x"]))))
    return F.struct(c["j"].alias("j"), strings.alias("strings"))


def _with_score(c: Column, type_signature: str) -> Column:
    score = F.size(F.filter(c["strings"], lambda s: _is_table_cell(s, type_signature)))
    return F.struct(c["j"].alias("j"), c["strings"].alias("strings"), score.alias("score"))


def _stage(d: DataFrame, name: str, expr: Column) -> DataFrame:
    return d.withColumn(name, pinned(expr))


def decode(
    df: DataFrame, body: str = "body", out: str = "decoded", type_signature: str = TYPE_SIGNATURE
) -> DataFrame:
    """Add column ``out``: struct(error, tokens, table, tail) decoded from ``body``.

    Each step is its own projection, so later steps refer to earlier results
    by name instead of repeating their expressions.
    """
    d = _stage(df, "_t", strip_ws(F.coalesce(F.col(body), F.lit(""))))
    payload = F.when(F.col("_t").startswith("//OK"), F.ltrim(F.substring("_t", 5, 1 << 30), F.lit(WS_CHARS))).otherwise(F.col("_t"))
    d = _stage(d, "_lex", F.regexp_extract_all(payload, F.lit(LEXEME), 0))
    d = _stage(d, "_codes", F.transform("_lex", _code))
    d = _stage(d, "_events", _events(F.col("_codes")))
    d = _stage(d, "_st", _structure(F.col("_codes"), F.col("_events")))
    d = _stage(d, "_own", _owner_per_lexeme(F.size("_lex"), F.col("_events"), F.col("_st.owners")))
    own = F.col("_own")
    codes = F.col("_codes")
    d = _stage(d, "_info",
        F.transform(
            "_lex",
            lambda x, j: F.struct(
                j.alias("j"),
                x.alias("x"),
                F.get(codes, j).alias("c"),
                F.get(own, j).alias("o"),
                F.coalesce(F.get(own, j - 1), F.lit(-2)).alias("po"),
            ),
        ),
    )
    root = F.col("_st.root")
    info = F.col("_info")
    d = _stage(d, "_items", F.filter(info, lambda e: (_is_scalar(e) & (e["o"] == root)) | (_opens_list(e) & (e["po"] == root)))
    )
    d = _stage(d, "_bad", F.col("_st.err") | F.exists(info, lambda e: (e["c"] == "x") | (_is_scalar(e) & (e["o"] == -2)))
    )
    d = _stage(d, "_cands",
        F.transform(
            F.filter("_items", lambda e: e["c"] == "["),
            lambda e: F.struct(
                e["j"].alias("j"),
                F.exists(info, lambda x: _opens_list(x) & (x["po"] == e["j"])).alias("nested"),
                F.filter(info, lambda x: _is_scalar(x) & (x["o"] == e["j"])).alias("cells"),
            ),
        ),
    )
    d = _stage(d, "_cands", F.transform("_cands", lambda c: _scored_candidate(c)))
    d = _stage(d, "_cands", F.transform("_cands", lambda c: _with_score(c, type_signature)))
    qualified = F.filter(
        "_cands",
        lambda c: (F.size(c["strings"]) >= 2) & ((c["score"] >= 2) | ((F.size(c["strings"]) >= 5) & (c["score"] >= 1))),
    )
    d = _stage(d, "_best",
        F.aggregate(
            qualified,
            F.struct(F.lit(-1).alias("j"), F.lit(-1).alias("score"), F.array().cast("array<string>").alias("strings")),
            lambda acc, c: F.when(
                c["score"] >= acc["score"],
                F.struct(c["j"].alias("j"), c["score"].alias("score"), c["strings"].alias("strings")),
            ).otherwise(acc),
        ),
    )
    items = F.col("_items")
    d = _stage(d, "_tat", F.array_position(F.transform(items, lambda e: e["j"]), F.col("_best.j")))
    tat = F.col("_tat")
    n_items = F.size(items)
    stream = F.when(tat > 0, F.slice(items, 1, F.greatest(tat - 1, F.lit(0)))).otherwise(items)
    tail = F.when(tat > 0, F.slice(items, tat + 1, n_items)).otherwise(F.filter(items, lambda e: F.lit(False)))
    is_ex = F.col("_t").startswith("//EX")
    ok = ~is_ex & ~F.col("_bad")
    d = _stage(
        d,
        out,
        F.struct(
            F.when(is_ex, F.lit("exception")).when(F.col("_bad"), F.lit("malformed")).alias("error"),
            F.when(ok, _tokens(stream)).alias("tokens"),
            F.when(ok, F.col("_best.strings")).alias("table"),
            F.when(ok, _tokens(tail)).alias("tail"),
        ),
    )
    return d.drop("_t", "_lex", "_codes", "_events", "_st", "_own", "_info", "_items", "_bad", "_cands", "_best", "_tat")
