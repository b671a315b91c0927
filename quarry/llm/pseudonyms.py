"""Keyed pseudonyms for personal data that keep the format of the original.

Card numbers, telephone numbers, IP addresses, identity numbers and dates are
validated and then permuted within all values of their format by a Feistel
network. Equal values get equal pseudonyms in every document, different values
different ones, and only the key leads back. Everything is built from Spark's
own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?![\w]|\.\d)"
MONTH = (
    r"(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?"
    r"|Nov(?:ember)?|Dec(?:ember)?)"
)
YEAR, SHORT = r"(?:19|20)\d\d", r"(?:0?[1-9]|[12]\d|3[01])"
DATE = (
    rf"(?<![\w-])(?:{YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])|{YEAR}/{SHORT}/{SHORT}"
    rf"|{SHORT}(?:/{SHORT}/|\.{SHORT}\.|-{SHORT}-){YEAR}|{SHORT} {MONTH} {YEAR}|{MONTH} {SHORT}, {YEAR})(?![\w-])"
)
IDENTITY = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
PHONE = (
    r"(?<![\w+])(?:\+?1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
    r"|(?<![\w+])\+\d{1,3}[ .-]?\d{2,4}(?:[ .-]\d{2,4}){1,3}(?![\w.]\d|\d)"
    r"|(?<![\w+])\+\d{1,3}[ .-]?\d{6,12}(?!\w)"
    r"|(?<![\w+-])(?<!\d\.)(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])"
)
# Groups of four, perhaps with three more digits; or 4-6-5 and 4-6-4.
GROUPED_CARD = r"(?:\d{4}(?:[ -]?\d{4}){3}(?:[ -]?\d{3})?|3\d{3}[ -]?\d{6}[ -]?\d{4,5})(?!\w)"
CARD = rf"(?<![\w-])(?:{GROUPED_CARD}|\d(?:(?![ -]{GROUPED_CARD})[ -]?\d){{12,18}}(?![\w-]))"
PERSONAL = "|".join([EMAIL, IP, DATE, IDENTITY, PHONE, CARD])
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 1900 to 2099 has 17 times 4297 days


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def valid_check_digit(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], secret: Column) -> Column:
    """Permute the pairs of numbers below ``sizes``, as a struct of ``l`` and ``r``.

    Each round shifts one half by a keyed hash of the other, so every round
    can be undone and no two pairs meet.
    """

    def shift(step: Column, side: str, other: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", secret, step, F.lit(side), other), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(halves: Column, step: Column) -> Column:
        return let(
            (halves.l + shift(step, "l", halves.r)) % sizes[0],
            lambda l: F.struct(l.alias("l"), ((halves.r + shift(step, "r", l)) % sizes[1]).alias("r")),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.reduce(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def permuted_digits(digits: Column, secret: Column) -> Column:
    """Permute the strings of 2 to 18 digits among those of equal length."""
    length = F.length(digits)
    half = F.floor(length / 2).cast("int")
    power = lambda n: F.pow(F.lit(10), n).cast("long")
    return let(
        feistel(
            digits.substr(F.lit(1), half),
            digits.substr(half + 1, length - half),
            (power(half), power(length - half)),
            secret,
        ),
        lambda h: F.concat(F.lpad(h.l.cast("string"), half, F.lit("0")), F.lpad(h.r.cast("string"), length - half, F.lit("0"))),
    )


def refill(original: Column, digits: Column) -> Column:
    """``original`` with its digits replaced in turn by ``digits``."""
    places = F.sequence(F.lit(1), F.length(original))

    def char(at: Column) -> Column:
        own = original.substr(at, F.lit(1))
        seen = F.length(F.regexp_replace(original.substr(F.lit(1), at), r"\D", ""))
        return F.when(own.rlike(r"\d"), digits.substr(seen, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(places, char), "")


def date_form(found: Column) -> Column:
    """The pattern that a date is written in. Slashes put the month first unless only the day can be."""
    month = F.when(found.rlike(r"[A-Za-z]{4}"), "MMMM").otherwise("MMM")
    mark = F.regexp_extract(found, r"[/.-]", 0)
    day_first = (mark != "/") | found.rlike(r"^(?:1[3-9]|[23]\d)/")
    day_first &= ~found.rlike(r"^\d+\D(?:1[3-9]|[23]\d)\D")
    padded = found.rlike(r"^\d\d\D\d\d\D")
    day, number = F.when(padded, "dd").otherwise("d"), F.when(padded, "MM").otherwise("M")
    return (
        F.when(found.rlike(r"^\d{4}-"), "yyyy-MM-dd")
        .when(found.rlike(r"^\d{4}/\d\d/\d\d$"), "yyyy/MM/dd")
        .when(found.rlike(r"^\d{4}/"), "yyyy/M/d")
        .when(found.rlike("^[A-Z]"), F.concat(month, F.lit(" d, yyyy")))
        .when(found.rlike("[A-Z]"), F.concat(F.lit("d "), month, F.lit(" yyyy")))
        .when(day_first, F.concat(day, mark, number, mark, F.lit("yyyy")))
        .otherwise(F.concat(number, mark, day, mark, F.lit("yyyy")))
    )


def card_number(found: Column) -> Column:
    """The longest run of whole groups from the start that is a valid card number; null if there is none."""
    heads = [F.regexp_extract(found, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0) for n in range(19, 12, -1)]
    valid = lambda head: (head != "") & valid_check_digit(F.regexp_replace(head, r"\D", ""))
    return F.get(F.filter(F.array(*heads), valid), F.lit(0))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``, or the match itself where it is not valid."""
    secret = lambda kind: F.lit(f"{key}|{kind}")
    digits = F.regexp_replace(found, r"\D", "")
    size = F.length(digits)

    def card(number: Column) -> Column:
        """The first digit stays; the last is set so that the number stays valid."""
        body = permuted_digits(number.substr(F.lit(2), F.length(number) - 2), secret("card"))
        return let(
            F.concat(number.substr(F.lit(1), F.lit(1)), body),
            lambda most: F.concat(
                most,
                F.get(F.filter(F.array(*map(F.lit, "0123456789")), lambda c: valid_check_digit(F.concat(most, c))), F.lit(0)),
            ),
        )

    def address(octets: Column) -> Column:
        pair = lambda a: octets[a].cast("long") * 256 + octets[a + 1].cast("long")
        sides = (F.lit(65536), F.lit(65536))
        return let(
            feistel(pair(0), pair(2), sides, secret("ip")),
            lambda h: F.concat_ws(".", F.floor(h.l / 256), h.l % 256, F.floor(h.r / 256), h.r % 256),
        )

    def date(day: Column) -> Column:
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        return let(
            feistel(F.floor(number / DAYS[1]), number % DAYS[1], tuple(map(F.lit, DAYS)), secret("date")),
            lambda h: F.call_function(
                "date_format", F.date_add(F.lit(FIRST_DAY).cast("date"), (h.l * DAYS[1] + h.r).cast("int")), date_form(found)
            ),
        )

    def identity(number: Column) -> Column:
        """Areas run from 001 to 899 without 666; groups and serials start at 1."""
        part = lambda at, size: number.substr(F.lit(at), F.lit(size)).cast("long")
        area = part(1, 3)
        return let(
            feistel(
                area - F.when(area > 666, 2).otherwise(1),
                (part(5, 2) - 1) * 9999 + part(8, 4) - 1,
                (F.lit(898), F.lit(99 * 9999)),
                secret("identity"),
            ),
            lambda h: F.format_string(
                "%03d-%02d-%04d",
                h.l + F.when(h.l > 664, 2).otherwise(1),
                F.floor(h.r / 9999) + 1,
                h.r % 9999 + 1,
            ),
        )

    def email(text: Column) -> Column:
        """An address has no fixed format, so both parts become keyed digests; equal domains stay equal."""
        part = lambda at: F.sha2(F.concat(secret("email"), F.lower(F.split(text, "@")[at])), 256)
        return F.concat(F.lit("u"), part(0).substr(1, 12), F.lit("@d"), part(1).substr(1, 8), F.lit(".example"))

    def phone(number: Column) -> Column:
        """The last seven digits change; what comes before names country and area."""
        area, own = number.substr(F.lit(1), size - 7), number.substr(size - 6, F.lit(7))
        return F.concat(area, permuted_digits(own, F.concat(secret("phone"), area)))

    def replaced_card(head: Column) -> Column:
        """What follows the number, such as a security code, stays."""
        new = let(let(F.regexp_replace(head, r"\D", ""), card), lambda d: refill(head, d))
        return F.when(head.isNotNull(), F.concat(new, found.substr(F.length(head) + 1, F.length(found))))

    full = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (
        F.when(F.contains(found, F.lit("@")), email(found))
        .when(full(IP), address(F.split(found, r"\.")))
        .when(full(DATE), F.coalesce(let(F.call_function("try_to_date", found, date_form(found)), date), found))
        .when(full(IDENTITY), identity(found))
        .when(full(PHONE) & size.between(8, 15), let(let(digits, phone), lambda d: refill(found, d)))
        .when(size >= 13, F.coalesce(let(card_number(found), replaced_card), found))
        .otherwise(found)
    )


def pseudonymise(documents: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace the personal data in a text column by pseudonyms.

    All other columns and all rows stay as they are, and so do texts without
    personal data, empty texts and nulls. ``key`` is the secret that links the
    pseudonyms of different runs; whoever holds it can undo those of numbers
    and dates.

    Replaced are e-mail addresses, IPv4 addresses, dates from 1900 to 2099 in
    digits or with an English month, identity numbers (123-45-6789), telephone
    numbers that are international, bracketed or in groups (415-555-2671), and
    card numbers with a valid check digit. Ten digits without any mark stay, as
    they may be any number. Dates with the day first and with the month first
    can get the same pseudonym.
    """
    text = F.col(column)
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    # Texts between the matches, each followed by the pseudonym of the match after it.
    woven = F.array_join(
        F.zip_with(
            F.split(text, PERSONAL, -1),
            F.transform(found, lambda m: pseudonym(m, key)),
            lambda between, new: F.concat(between, F.coalesce(new, F.lit(""))),
        ),
        "",
    )
    return documents.withColumn(column, F.when(text.rlike(r"[0-9@]"), woven).otherwise(text))
