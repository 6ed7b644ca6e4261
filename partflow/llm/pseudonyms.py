"""Pseudonyms for personal numbers, dates and mail addresses that keep their format.

Each value found in a text is checked (card numbers by their check digit, dates by the
calendar, and so on), split into parts with a fixed number of choices each, and permuted
by a keyed Feistel network over those parts.  The result is again a valid value of the
same format, and with the same key a value has the same pseudonym in every document.
Different values of a format never share one.  Text that fails its check stays.

Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.tables import read_table

ROUNDS = 8
KEY_SETTING = "spark.partflow.pseudonyms.key"

MAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
CARD = r"\d(?:[ -]?\d){12,18}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}"
#: Values stand alone: no letter, digit or joining sign before or after them.  Only a date may have a time after it.
VALUE = (rf"(?<![A-Za-z0-9._%+@-])(?:(?:{MAIL}|{PHONE}|{DATE}|{SOCIAL}|{ADDRESS}|{CARD})"
         rf"(?![A-Za-z0-9_@]|[.-][0-9])|(?:{DATE})(?=[Tt][0-9]{{2}}))")

DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d\d\.": "dd.MM.yyyy", r"^\d\d/": "MM/dd/yyyy"}
#: The calendar repeats after 400 years, which have 189 * 773 days.
FIRST_DAY, DAY_PARTS = "1800-01-01", (189, 773)


def _ints(*values: Column | int) -> Column:
    return F.array(*[(F.lit(v) if isinstance(v, int) else v).cast("int") for v in values])


def permuted(parts: Column, choices: Column, key: str) -> Column:
    """``parts`` (numbers, each below its entry in ``choices``) permuted by the keyed Feistel network.

    In turn, one half of the parts is shifted by amounts that depend on the other half."""
    half = F.floor(F.size(parts) / 2)

    def one_round(now: Column, turn: Column) -> Column:
        first = turn % 2 == 0
        other = F.array_join(F.transform(now, lambda x, i: F.when((i < half) != first, x).otherwise(-1)), ",")

        def shifted(x: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), turn, i, F.array_join(choices, ","), other), 256)
            by = F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")
            return F.when((i < half) == first, ((x + by) % F.get(choices, i)).cast("int")).otherwise(x)

        return F.transform(now, shifted)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), parts, one_round)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, everything between them unchanged."""
    def char(i: Column) -> Column:
        own = F.substr(value, i, F.lit(1))
        nth = F.length(_digits(F.substr(value, F.lit(1), i)))
        return F.when(own.rlike("[0-9]"), F.substr(digits, nth, F.lit(1))).otherwise(own)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), char), "")


def _number(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def _padded(number: Column, length: int) -> Column:
    return F.lpad(number.cast("string"), length, "0")


def _check_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum; the last digit is doubled if ``doubled`` is 0, the one before it if 1."""
    listed = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    weighed = F.transform(listed, lambda d, i: F.when(i % 2 == doubled, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    inner = F.transform(F.split(F.substr(digits, F.lit(2), F.length(digits) - 2), ""), lambda c: c.cast("int"))
    body = F.concat(F.substring(digits, 1, 1),
                    F.array_join(permuted(inner, F.transform(inner, lambda _: F.lit(10)), key), ""))
    check = (10 - _check_sum(body, 0) % 10) % 10
    valid = (_check_sum(digits, 1) % 10 == 0) & digits.rlike("^[2-6]")
    return F.when(valid, _refilled(value, F.concat(body, check.cast("string")))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    digits = _digits(value)
    own = F.substr(digits, F.length(digits) - 9)
    parts = permuted(_ints(_number(own, 1, 3), _number(own, 4, 3), _number(own, 7, 4)), _ints(1000, 1000, 10000), key)
    new = F.concat(_padded(F.get(parts, F.lit(0)), 3), _padded(F.get(parts, F.lit(1)), 3), _padded(F.get(parts, F.lit(2)), 4))
    return _refilled(value, F.concat(F.when(F.length(digits) > 10, "1").otherwise(""), new))


def _social(value: Column, key: str) -> Column:
    area, group, serial = _number(value, 1, 3), _number(value, 5, 2), _number(value, 8, 4)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    parts = permuted(_ints(area - 1 - (area > 666).cast("int"), group - 1, serial - 1), _ints(898, 99, 9999), key)
    first = F.get(parts, F.lit(0)) + 1
    new = F.concat_ws("-", _padded(first + (first > 665).cast("int"), 3), _padded(F.get(parts, F.lit(1)) + 1, 2),
                      _padded(F.get(parts, F.lit(2)) + 1, 4))
    return F.when(valid, new).otherwise(value)


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    new = F.array_join(permuted(octets, _ints(256, 256, 256, 256), key), ".")
    return F.when(F.forall(octets, lambda x: x < 256), new).otherwise(value)


def _date(value: Column, key: str) -> Column:
    out = value
    for shape, form in DATE_FORMATS.items():
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        parts = permuted(_ints(F.floor(day / DAY_PARTS[1]), day % DAY_PARTS[1]), _ints(*DAY_PARTS), key)
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), F.get(parts, F.lit(0)) * DAY_PARTS[1] + F.get(parts, F.lit(1)))
        known = value.rlike(shape) & day.between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1)
        out = F.when(known, F.date_format(moved, form)).otherwise(out)
    return out


def _mail(value: Column, key: str) -> Column:
    """Letters and digits of the name change; its other signs and the domain stay."""
    name = F.split(F.substring_index(value, "@", 1), "")
    lower, upper, digit = (lambda c: c.rlike("[a-z]")), (lambda c: c.rlike("[A-Z]")), (lambda c: c.rlike("[0-9]"))
    place = F.transform(name, lambda c: F.when(digit(c), F.ascii(c) - 48).when(lower(c), F.ascii(c) - 97)
                        .when(upper(c), F.ascii(c) - 65).otherwise(0))
    choices = F.transform(name, lambda c: F.when(digit(c), 10).when(lower(c) | upper(c), 26).otherwise(1))
    new = F.zip_with(name, permuted(place, choices, key), lambda c, x: F.when(digit(c), x.cast("string"))
                     .when(lower(c), F.char(x + 97)).when(upper(c), F.char(x + 65)).otherwise(c))
    return F.concat(F.array_join(new, ""), F.lit("@"), F.substring_index(value, "@", -1))


#: Kind, pattern of the whole value, and the function that gives its pseudonym (or the value, if invalid).
KINDS = (("mail", MAIL, _mail), ("date", DATE, _date), ("social", SOCIAL, _social), ("address", ADDRESS, _address),
         ("phone", PHONE, _phone), ("card", CARD, _card))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value of a known format; any other value is returned as it is."""
    out = value
    for _, pattern, change in reversed(KINDS):
        out = F.when(value.rlike(f"^(?:{pattern})$"), change(value, key)).otherwise(out)
    return out


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal values in column ``text`` replaced and a column ``n_replaced`` added.

    Rows and other columns stay, but for one already called ``n_replaced``, which is replaced; a null text stays null
    with ``n_replaced`` 0."""
    docs = docs.drop("n_replaced")
    longest = max(docs.columns, key=len)
    before, after = f"{longest} before", f"{longest} after"  # names that no column has
    whole = F.col(text)
    may_hold = whole.rlike("[0-9@]")
    old = F.when(may_hold, F.regexp_extract_all(whole, F.lit(f"({VALUE})"), 1))
    found = docs.withColumn(before, old).withColumn(after, F.transform(F.col(f"`{before}`"), lambda v: pseudonym(v, key)))
    old, new = F.col(f"`{before}`"), F.col(f"`{after}`")
    between = F.split(whole, VALUE, -1)
    rebuilt = F.array_join(F.zip_with(between, F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    changed = F.size(F.filter(F.zip_with(old, new, lambda a, b: a != b), lambda x: x))
    return found.select(*[F.when(F.size(old) > 0, rebuilt).otherwise(whole).alias(text) if c == text
                          else F.col(f"`{c}`") for c in docs.columns],
                        F.when(F.size(old) > 0, changed).otherwise(0).alias("n_replaced"))


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal values replaced: ``doc_id, text, n_replaced``.

    The key is the session's ``spark.partflow.pseudonyms.key``; set a secret one in production."""
    key = spark.conf.get(KEY_SETTING, "unset")
    return with_pseudonyms(read_table(spark, tables_dir, "documents", "doc_id", "text"), key)
