"""Replaces personal numbers and dates by pseudonyms of the same format, in Spark SQL only.

A number is split into two halves, and each half is in turn shifted by a keyed hash of the other
(a Feistel network). This maps the numbers of one format onto each other one to one, so equal
values get equal pseudonyms in all documents and different values stay different. Only values that
pass their format's check are replaced: card numbers by check digit, dates by the calendar,
addresses by their range. Separators, country codes and check digits stay valid.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10
KEY_SETTING = "spark.shelfscan.pseudonymKey"

# Each pattern begins where no longer match could have begun, so that a scan never goes back.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4 = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
# Only a digit directly beside a date or number makes it part of a longer one, so lists and ranges
# are found value by value. A decimal fraction begins no phone number.
DATE = (r"(?<![0-9])(?:[0-9]{4}(?:-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}"
        r"|[0-9]{1,2}(?:\.[0-9]{1,2}\.|/[0-9]{1,2}/)[0-9]{4})(?![0-9])")
LOCAL = (r"(?:(?:\([0-9]{3}\)|(?<![0-9]|[0-9]\.)[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}"
         r"|(?<![0-9])[0-9]{3}\.[0-9]{3}\.[0-9]{4})(?![0-9])")
SOCIAL = r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
# A card number in groups of four may follow another group of four, such as a year.
CARD = (r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3,4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
        r"(?![0-9])")
# An international number has 8 to 15 digits in groups of any size. With some country codes its own
# part has ten digits; otherwise it takes the groups that follow, up to one that begins another value.
COUNTRY = (r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
           r"(?:[ .-]?\(0\))?")
_NEXT = rf"(?:[ .-](?!{DATE}|{IPV4}|{CARD}))?[0-9]"
_MORE = rf"(?:[ .-](?!{DATE}|{IPV4}|{CARD}|{SOCIAL}|{LOCAL}))?[0-9]"
PHONE = (rf"(?<![0-9])\+(?:(?:[17]|44|91)(?:[ .-]?\([0-9]{{3}}\)|(?:{_NEXT}){{3}})(?:{_NEXT}){{7}}"
         rf"|[1-9][0-9]{{0,2}}[ .-]?\([0-9]{{1,5}}\)(?:{_NEXT}){{5}}(?:{_MORE}){{0,6}}"
         rf"|[1-9](?:{_NEXT}){{7}}(?:{_MORE}){{0,7}})(?![0-9])|{LOCAL}")
ANY = "|".join((EMAIL, DATE, IPV4, CARD, SOCIAL, PHONE))

# Dates are permuted among the 73,049 days from 1900 to 2099, which is 17 times 4,297.
FIRST_DAY, DAY_MODULI = "1900-01-01", (17, 4297)
# Three of five dates have a day above 12, so a walk that looks for one ends long before.
DATE_STEPS = 64


def _whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def feistel(left: Column, right: Column, moduli: tuple, tweak: Column) -> Column:
    """Permutes the pairs (left, right) below `moduli`; the struct's fields are `l` and `r`."""
    below_left, below_right = (m if isinstance(m, Column) else F.lit(m).cast("long") for m in moduli)

    def shift(step: Column, other: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", tweak, step.cast("string"), other.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(state: Column, step: Column) -> Column:
        even = step % 2 == 0
        return F.struct(
            F.when(even, (state["l"] + shift(step, state["r"]) % below_left) % below_left)
            .otherwise(state["l"]).alias("l"),
            F.when(even, state["r"])
            .otherwise((state["r"] + shift(step, state["l"]) % below_right) % below_right).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(digits: Column, tweak: Column) -> Column:
    """Maps strings of 2 to 19 digits one to one onto those of the same length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")

    def power(places: Column) -> Column:
        return F.pow(F.lit(10), places).cast("long")

    def padded(pair: Column) -> Column:
        return F.concat(F.lpad(pair["l"].cast("string"), half, F.lit("0")),
                        F.lpad(pair["r"].cast("string"), size - half, F.lit("0")))

    return _once(feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size),
                         (power(half), power(size - half)),
                         F.concat_ws("|", tweak, size.cast("string"))), padded)


def _once(value: Column, use) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def luhn_sum(digits: Column) -> Column:
    """Digits from the right, every second one doubled, summed up digit by digit."""
    def weigh(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    each = F.transform(F.split(F.reverse(digits), ""), weigh)
    return F.aggregate(each, F.lit(0), lambda total, x: total + x)


def _refill(found: Column, digits: Column) -> Column:
    """`found` with its digits replaced, one after another, by `digits`."""
    runs = F.regexp_extract_all(found, F.lit(r"[0-9]|[^0-9]"), F.lit(0))
    state = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))

    def put(s: Column, char: Column) -> Column:
        digit = char.rlike("[0-9]")
        return F.struct((s["at"] + digit.cast("int")).alias("at"), F.concat(
            s["out"], F.when(digit, F.substring(digits, s["at"], F.lit(1))).otherwise(char)).alias("out"))

    return F.aggregate(runs, state, put)["out"]


def _valid_card(found: Column) -> Column:
    return luhn_sum(F.regexp_replace(found, "[^0-9]", "")) % 10 == 0


def _new_card(found: Column, key: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)

    def with_check_digit(number: Column) -> Column:
        check = (10 - luhn_sum(F.concat(number, F.lit("0"))) % 10) % 10
        return F.concat(number, check.cast("string"))

    new = _once(permute_digits(payload, F.concat(key, F.lit("card"))), with_check_digit)
    return _once(new, lambda n: _refill(found, n))


def _card(found: Column, key: Column) -> Column:
    """Of five groups of four digits, the first four or the last four may be the card's."""
    five = F.length(found) == 24
    start = F.when(five & ~_valid_card(F.substring(found, 1, 19)), 6).otherwise(1)

    def replaced(start: Column) -> Column:
        size = F.when(five, 19).otherwise(F.length(found))
        own = F.substring(found, start, size)
        return F.when(_valid_card(own), F.concat(
            F.substring(found, F.lit(1), start - 1), _new_card(own, key),
            F.substring(found, start + size, F.length(found)))).otherwise(found)

    return _once(start, replaced)


def _numbers(found: Column, key: Column, kind: str) -> Column:
    """All digits but those of a country code."""
    country = F.regexp_extract(found, f"^{COUNTRY}", 0)
    own = F.substring(found, F.length(country) + 1, F.length(found))
    new = permute_digits(F.regexp_replace(own, "[^0-9]", ""), F.concat(key, F.lit(kind)))
    return F.concat(country, _once(new, lambda n: _refill(own, n)))


def _address(found: Column, key: Column) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("int"))
    high, low = (parts[i] * 256 + parts[i + 1] for i in (0, 2))
    new = feistel(high, low, (65536, 65536), F.concat(key, F.lit("ipv4")))
    dotted = _once(new, lambda n: F.concat_ws(".", *[
        F.floor(n[side] / 256).cast("string") if top else (n[side] % 256).cast("string")
        for side in ("l", "r") for top in (True, False)]))
    return F.when(F.forall(parts, lambda p: p < 256), dotted).otherwise(found)


def _date(found: Column, key: Column) -> Column:
    """A date with slashes that no calendar has with the day first is read with the month first."""
    first, (below_left, below_right) = F.lit(FIRST_DAY).cast("date"), DAY_MODULI

    def date(number: Column) -> Column:
        return F.date_add(first, number.cast("int"))

    def step(number: Column) -> Column:
        new = feistel(F.floor(number / below_right), number % below_right, DAY_MODULI, F.concat(key, F.lit("date")))
        return _once(new, lambda n: n["l"] * below_right + n["r"])

    def number(pattern: str) -> Column:
        return F.datediff(F.try_to_timestamp(found, F.lit(pattern)).cast("date"), first).cast("long")

    def permuted(pattern: str, month_first: bool = False) -> Column:
        day = number(pattern)
        new = step(day)
        if month_first:
            # Steps on to a date that can't be read with the day first either, so that no two dates meet.
            new = F.aggregate(F.sequence(F.lit(1), F.lit(DATE_STEPS)), new, lambda n, _: F.when(
                F.dayofmonth(date(n)) > 12, n).otherwise(step(n)))
        text = _once(new, lambda n: F.date_format(date(n), pattern))
        return F.when((day >= 0) & (day < below_left * below_right), text).otherwise(found)

    def either(long: str, short: str, month_first: bool = False) -> Column:
        """Both parts with two digits, or as few as they need."""
        return F.when(F.length(found) == 10, permuted(long, month_first)).otherwise(permuted(short, month_first))

    return (F.when(found.rlike("^[0-9]{4}-"), either("yyyy-MM-dd", "yyyy-M-d"))
            .when(found.rlike("^[0-9]{4}/"), either("yyyy/MM/dd", "yyyy/M/d"))
            .when(found.contains("."), either("dd.MM.yyyy", "d.M.yyyy"))
            .when(number("d/M/yyyy").isNotNull(), either("dd/MM/yyyy", "d/M/yyyy"))
            .otherwise(either("MM/dd/yyyy", "M/d/yyyy", month_first=True)))


def _email(found: Column, key: Column) -> Column:
    """A mailbox has no fixed format to permute within; a keyed hash names it at its domain."""
    name = F.sha2(F.concat_ws("|", key, F.lit("email"), F.lower(found)), 256)
    return F.concat(F.lit("user-"), F.substring(name, 1, 16),
                    F.regexp_extract(found, "@.*$", 0))


def pseudonym(found: Column, key: Column) -> Column:
    """The pseudonym of one match of ANY; the match itself if it fails its format's check."""
    return (F.when(found.contains("@"), _email(found, key))
            .when(found.rlike(_whole(DATE)), _date(found, key))
            .when(found.rlike(_whole(IPV4)), _address(found, key))
            .when(found.rlike(_whole(CARD)), _card(found, key))
            .when(found.rlike(_whole(SOCIAL)), _numbers(found, key, "social"))
            .otherwise(_numbers(found, key, "phone")))


def session_key(spark: SparkSession) -> str:
    """The key set in spark.shelfscan.pseudonymKey, or a new random one.

    With a random key, pseudonyms are linked within one run only.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`docs` with the personal data in `text` replaced; `n_chars`, if there, is counted anew.

    The key stands in the query plan, so keep plans and event logs as private as the key. A NULL
    or empty text stays as it is, and so does every value outside its format's range, such as a
    number whose check digit is wrong or a date that no calendar has.
    """
    source, secret = F.col(text), F.lit(key)
    between = F.split(source, ANY, -1)
    found = F.regexp_extract_all(source, F.lit(ANY), F.lit(0))
    replaced = F.concat(F.transform(found, lambda m: pseudonym(m, secret)), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, b)), "")
    # Most texts hold none of this, and one look for a digit or an @ settles many of them.
    private = source.rlike("[0-9@]") & source.rlike(ANY)
    out = docs.withColumn(text, F.when(private, joined).otherwise(source))
    return out.withColumn("n_chars", F.length(text).cast("long")) if "n_chars" in docs.columns else out
