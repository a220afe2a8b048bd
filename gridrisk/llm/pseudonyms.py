"""Format-preserving pseudonyms for personal data in texts.

Mail addresses, secret tokens, dates, network addresses, phone numbers and card numbers are found by their
form and validated where the form has a rule (calendar, octets, check digit).  Each is replaced by
another value of the same form: its letters and digits, or its day, are permuted by a keyed Feistel
network.  A value has the same pseudonym in every document, two values never share one, and whoever has the key
can turn pseudonyms back.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: A place in a text is taken by the first form that fits.
FORMS = "|".join([
    r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]{1,64}+@[A-Za-z0-9\-]{1,63}+(?:\.[A-Za-z0-9\-]{1,63}+)+",
    r"(?<![0-9A-Za-z])(?:[0-9a-f]{24,128}+|[0-9A-F]{24,128}+)(?![0-9A-Za-z])",
    r"(?<![\d\-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d\-])",
    r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    r"\+\d{1,3}[ \-]?(?:\(\d{1,4}\)[ \-]?)?\d{2,4}(?:[ \-]?\d{2,4}){1,3}(?!\d)",
    r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ \-]\d{4}){3})(?!\d)",
])
#: Dates are permuted among this many years of 365 days from the first day on; others stay.
FIRST_DAY, YEARS = "1900-01-01", 200
#: Letters or digits permuted together; a number of half as many must stay below 10**15.
PIECE = 18
LETTERS, BASE_26 = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdefghijklmnop"


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, computing ``value`` once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def feistel(a: Column, b: Column, below_a: Column, below_b: Column, key: str, tweak: Column, inverse: bool) -> Column:
    """Permute the pairs ``a < below_a, b < below_b`` (each bound at most 10**15); gives a struct ``a, b``."""
    def keyed(i: Column, half: Column, below: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, i.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % below * (-1 if inverse else 1)

    def step(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(
            F.pmod(s["a"] + keyed(i, s["b"], below_a), below_a).alias("a"), s["b"].alias("b"))).otherwise(F.struct(
                s["a"].alias("a"), F.pmod(s["b"] + keyed(i, s["a"], below_b), below_b).alias("b")))

    order = range(ROUNDS)
    return F.aggregate(F.array(*[F.lit(i) for i in (reversed(order) if inverse else order)]),
                       F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")), step)


def _permuted(text: Column, radix: int, key: str, inverse: bool) -> Column:
    """Permute a string of digits in base ``radix`` among those of its length."""
    def piece(at: Column) -> Column:
        own = F.substring(text, at, F.lit(PIECE))
        n = F.length(own)
        half = F.floor(n / 2).cast("int")
        number = lambda s: F.coalesce(F.conv(s, radix, 10).cast("long"), F.lit(0))
        below = lambda k: F.pow(F.lit(float(radix)), k).cast("long")
        shown = lambda x, k: F.lpad(F.lower(F.conv(x.cast("string"), 10, radix)), k, F.lit("0"))
        mixed = feistel(number(F.substring(own, F.lit(1), half)), number(F.substring(own, half + 1, n)), below(half),
                        below(n - half), key, F.concat_ws(",", F.lit(radix), at, n), inverse)
        return _let(mixed, lambda m: F.concat(shown(m["a"], half), shown(m["b"], n - half)))

    return F.when(text == "", text).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), F.length(text), F.lit(PIECE)), piece), ""))


def check_digit(digits: Column) -> Column:
    """The Luhn check digit that belongs after ``digits``."""
    def weighed(i: Column) -> Column:
        doubled = (F.length(digits) - i) % 2 == 0
        d = F.substring(digits, i, F.lit(1)).cast("int")
        return F.when(doubled, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighed), F.lit(0), lambda t, d: t + d)
    return ((10 - total % 10) % 10).cast("string")


def _filled(shape: Column, letters: Column, digits: Column) -> Column:
    """``shape`` with its letters and its digits replaced, in order; upper case stays upper case."""
    def sign(i: Column) -> Column:
        own = F.substring(shape, i, F.lit(1))
        nth = lambda other: F.length(F.regexp_replace(F.substring(shape, F.lit(1), i), other, ""))
        letter = F.substring(letters, nth("[^A-Za-z]"), F.lit(1))
        return (F.when(own.rlike("[0-9]"), F.substring(digits, nth("[^0-9]"), F.lit(1)))
                .when(own.rlike("[a-z]"), letter).when(own.rlike("[A-Z]"), F.upper(letter)).otherwise(own))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), sign), "")


def pseudonym(value: Column, key: str, inverse: bool = False) -> Column:
    """The pseudonym of a value that has one of ``FORMS``, or with ``inverse`` the value behind it.

    A value that its form's rule rejects (no such day, wrong check digit) is returned as it is.
    """
    def in_shape(part: Column) -> Column:
        """Letters permuted as numbers in base 26, digits in base 10."""
        letters = F.translate(F.lower(F.regexp_replace(part, "[^A-Za-z]", "")), LETTERS, BASE_26)
        new = _let(letters, lambda s: F.translate(_permuted(s, 26, key, inverse), BASE_26, LETTERS))
        digits = _let(F.regexp_replace(part, "[^0-9]", ""), lambda s: _permuted(s, 10, key, inverse))
        return _let(F.struct(new.alias("l"), digits.alias("d")), lambda x: _filled(part, x["l"], x["d"]))

    day = F.datediff(value.try_cast("date"), F.lit(FIRST_DAY).cast("date"))
    moved = feistel(F.floor(day / 365), day % 365, F.lit(YEARS), F.lit(365), key, F.lit("day"), inverse)
    date = F.when((day >= 0) & (day < 365 * YEARS), _let(moved, lambda m: F.date_add(
        F.lit(FIRST_DAY).cast("date"), (m["a"] * 365 + m["b"]).cast("int")).cast("string"))).otherwise(value)
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    address = _let(_let(octets, lambda o: feistel(
        F.get(o, F.lit(0)) * 256 + F.get(o, F.lit(1)), F.get(o, F.lit(2)) * 256 + F.get(o, F.lit(3)), F.lit(65536),
        F.lit(65536), key, F.lit("net"), inverse)), lambda m: F.concat_ws(
            ".", F.floor(m["a"] / 256), m["a"] % 256, F.floor(m["b"] / 256), m["b"] % 256))
    country = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    phone = F.concat(country, in_shape(F.substring(value, F.length(country) + 1, F.length(value))))
    name = F.substring_index(value, "@", 1)
    mail = F.concat(in_shape(name), F.substring(value, F.length(name) + 1, F.length(value)))

    def card(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        return F.when(check_digit(body) != F.substring(digits, -1, 1), value).otherwise(_filled(
            value, F.lit(""), _let(_permuted(body, 10, key, inverse), lambda b: F.concat(b, check_digit(b)))))

    token = _let(F.lower(value), lambda s: _permuted(s, 16, key, inverse))
    return (F.when(value.contains("@"), mail).when(value.startswith("+"), phone)
            .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), date).when(value.contains("."), address)
            .when(value.rlike("^[0-9A-F]*[A-F][0-9A-F]*$"), F.upper(token)).when(F.length(value) >= 24, token)
            .otherwise(_let(F.regexp_replace(value, "[^0-9]", ""), card)))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", inverse: bool = False) -> DataFrame:
    """``docs`` with each personal value in ``text_col`` replaced; all other columns stay as they are.

    With ``inverse`` and the same key, the values come back.  Null and empty texts stay as they are, repeated
    rows get equal results, and an empty table stays empty.
    """
    text = F.col(text_col).cast("string")
    found = F.regexp_extract_all(text, F.lit(FORMS), F.lit(0))
    gaps = F.split(text, FORMS, -1)
    new = _let(found, lambda values: F.when(F.size(values) == 0, text).otherwise(F.array_join(F.zip_with(
        gaps, F.transform(values, lambda v: pseudonym(v, key, inverse)),
        lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")))
    return docs.withColumn(text_col, new)
