"""Keyed, format-preserving pseudonyms for personal values in text.

Values are found by their shape and checked: card numbers by their check
digit, dates by the calendar, addresses by their range. Each is replaced by
another valid value of the same format through a Feistel permutation under a
secret key. The permutation has no exceptions or collisions, so equal values
get equal pseudonyms in all documents, different ones stay different, and
nothing needs to be stored or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text import free_name

#: Rounds of the permutation; an even number, so that both halves return to their places.
ROUNDS = 8

#: The shapes in which values are looked for. Where two start at the same place the first counts.
SHAPES = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+\-]{0,63}+@[A-Za-z0-9][A-Za-z0-9\-]*+(?:\.[A-Za-z0-9\-]++)+",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "date": r"(?<![\d\-/.])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d]|[\-/.]\d)",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ \-]\d{4}){3}|\d{4}[ \-]\d{6}[ \-]\d{5})(?!\d)",
    "phone": r"(?<![\d])(?:\+1[ .\-]?)?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .\-])[2-9]\d{2}[ .\-]\d{4}(?!\d)",
    "abroad": r"(?<![\d+])\+[1-9](?:[ .\-/]?\(?\d\)?){7,14}(?!\d|[.\-/:]\d)",
    "social": r"(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])",
}
PATTERN = "|".join(SHAPES.values())
#: No value is without one of these, which are quickly looked for.
HINT = r"@|\d[^\p{L}]{0,3}\d"

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: First and last day that a date pseudonym may have; others are left alone.
_FIRST_DAY, _LAST_DAY = "1900-01-01", "2099-12-31"
#: The days between them up to the 12th of a month, as the product of two numbers.
_EARLY_DAYS = (160, 180)
#: As many as there are days between them after the 12th of a month, and one more.
_LATE_DAYS = (150, 295)
#: Date formats by separator, in the order in which they are tried.
_DATE_FORMS = (("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), ("/", "MM/dd/yyyy"), ("/", "dd/MM/yyyy"))
#: What stays of a number abroad: country code, trunk zero and the digit after it.
_ABROAD = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})0?\d"


def _number(key: Column, *parts: Column | str) -> Column:
    """A keyed number below 2**60 that depends on all parts."""
    said = F.concat_ws("|", key, *[p if isinstance(p, Column) else F.lit(p) for p in parts])
    return F.conv(F.substring(F.sha2(said, 256), 1, 15), 16, 10).cast("long")


def _turned(text: Column, key: Column, turn: Column, other: Column) -> Column:
    """Move each letter and digit of the text on within its kind, as the key and the other half say."""

    def char(i: Column) -> Column:
        c = F.substr(text, i, F.lit(1))
        step = _number(key, turn.cast("string"), i.cast("string"), other)
        digit = F.instr(F.lit("0123456789"), c) - 1
        small = F.instr(F.lit(_LETTERS), c) - 1
        large = F.instr(F.lit(_LETTERS.upper()), c) - 1
        pick = lambda kind, at, n: F.substr(F.lit(kind), (F.pmod(at + step, F.lit(n)) + 1).cast("int"), F.lit(1))
        return F.when(digit >= 0, pick("0123456789", digit, 10)).when(
            small >= 0, pick(_LETTERS, small, 26)).when(
            large >= 0, pick(_LETTERS.upper(), large, 26)).otherwise(c)

    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
    return F.coalesce(F.array_join(F.transform(places, char), ""), F.lit(""))


def permute_text(text: Column, key: Column) -> Column:
    """Permute the ASCII letters and digits of a text, each within its kind; the rest stays."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1, F.length(text)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda s, turn: F.struct(s["b"].alias("a"), _turned(s["a"], key, turn, s["b"]).alias("b")),
        lambda s: F.concat(s["a"], s["b"]))


def permute_number(number: Column, sizes: tuple[int, int], key: Column) -> Column:
    """Permute the whole numbers from 0 to below the product of the sizes."""
    m, n = sizes
    start = F.struct(F.floor(number / n).cast("long").alias("a"), F.pmod(number, F.lit(n)).cast("long").alias("b"))

    def step(s: Column, turn: Column) -> Column:
        odd = turn % 2 == 1
        said = _number(key, turn.cast("string"), F.when(odd, s["b"]).otherwise(s["a"]).cast("string"))
        return F.struct(F.when(odd, F.pmod(s["a"] + said, F.lit(m))).otherwise(s["a"]).alias("a"),
                        F.when(odd, s["b"]).otherwise(F.pmod(s["b"] + said, F.lit(n))).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["a"] * n + s["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(shape: Column, digits: Column) -> Column:
    """The shape with its digits replaced, in order."""
    return F.array_join(F.zip_with(
        F.split(shape, r"\d"), F.split(digits, ""),
        lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def _valid_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(value: Column, key: Column) -> Column:
    """Keep the first digit, permute the others, and set the check digit anew."""
    digits = _digits(value)
    body = F.concat(F.substring(digits, 1, 1), permute_text(
        F.substr(digits, F.lit(2), F.length(digits) - 2), F.concat(key, F.lit("card"))))
    check = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                     _valid_card)
    return F.when(_valid_card(digits), _refill(value, check[0]))


def _phone(value: Column, key: Column) -> Column:
    """Keep the country and the first digits of the area and exchange; permute the others."""
    digits = _digits(value)
    own = F.substr(digits, F.length(digits) - 9, F.lit(10))
    rest = permute_text(F.concat(F.substring(own, 2, 2), F.substring(own, 5, 6)), F.concat(key, F.lit("phone")))
    new = F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), F.substring(own, 1, 1),
                   F.substring(rest, 1, 2), F.substring(own, 4, 1), F.substring(rest, 3, 6))
    return _refill(value, new)


def _abroad(value: Column, key: Column) -> Column:
    """Keep the country code and the first digit after it; permute the others."""
    digits = _digits(value)
    head = F.regexp_extract(digits, _ABROAD, 0)
    rest = permute_text(F.substr(digits, F.length(head) + 1, F.length(digits)), F.concat(key, F.lit("abroad")))
    return F.when(digits.rlike(r"^1[2-9]\d{2}[2-9]\d{6}$"), _phone(value, key)).otherwise(
        _refill(value, F.concat(head, rest)))


def _social(value: Column, key: Column) -> Column:
    return _refill(value, permute_text(_digits(value), F.concat(key, F.lit("social"))))


def _address(value: Column, key: Column) -> Column:
    """Permute all addresses of four numbers up to 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    new = permute_number(number, (65536, 65536), F.concat(key, F.lit("address")))
    text = F.concat_ws(".", *[F.pmod(F.shiftright(new, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])
    return F.when(F.forall(parts, lambda p: p <= 255), text)


def _late_date(day: Column, key: Column) -> Column:
    """Permute the days after the 12th of their month among themselves."""
    first = F.lit(_FIRST_DAY).cast("date")
    start = lambda month: F.datediff(F.add_months(first, month), first).cast("long") - month * 12
    month = ((F.year(day) - int(_FIRST_DAY[:4])) * 12 + F.month(day) - 1).cast("int")
    permuted = lambda number: permute_number(number, _LATE_DAYS, F.concat(key, F.lit("late date")))
    # The one number too many is passed over by another turn.
    last = F.lit(_LATE_DAYS[0] * _LATE_DAYS[1] - 1).cast("long")
    once = permuted(start(month) + F.dayofmonth(day) - 13)
    # Months have 18.4 such days on average, so that the month sought is next to the guess at most.
    return F.transform(F.array(F.when(once == last, permuted(last)).otherwise(once)), lambda new: F.element_at(F.transform(
        F.filter(F.sequence((F.floor(new / 18.437) + 1).cast("int"), F.greatest(
            F.lit(0), F.floor(new / 18.437) - 1).cast("int"), F.lit(-1)), lambda m: start(m) <= new),
        lambda m: F.date_add(F.add_months(first, m), (new - start(m) + 12).cast("int"))), 1))[0]


def _early_date(day: Column, key: Column) -> Column:
    """Permute the first twelve days of the months among themselves."""
    number = ((F.year(day) - int(_FIRST_DAY[:4])) * 12 + F.month(day) - 1) * 12 + F.dayofmonth(day) - 1
    return F.transform(F.array(permute_number(number.cast("long"), _EARLY_DAYS, F.concat(key, F.lit("early date")))), lambda new: F.date_add(
        F.add_months(F.lit(_FIRST_DAY).cast("date"), F.floor(new / 12).cast("int")), F.pmod(new, F.lit(12)).cast("int")))[0]


def _date(value: Column, key: Column) -> Column:
    """Permute the days of two centuries, alike in every format.

    The separator tells the format. With slashes the month is first, unless
    only the day can be. Days up to the 12th stay such days, and later ones
    later, so a pseudonym is read in the format of its value.
    """
    def read(i: int) -> Column:
        separator, form = _DATE_FORMS[i]
        day = F.try_to_timestamp(value, F.lit(form)).cast("date")
        known = F.contains(value, F.lit(separator)) & day.between(F.lit(_FIRST_DAY).cast("date"), F.lit(_LAST_DAY).cast("date"))
        return F.when(known, F.struct(day.alias("day"), F.lit(i).alias("form")))

    found = F.array_compact(F.array(F.coalesce(*map(read, range(len(_DATE_FORMS))))))
    moved = F.transform(found, lambda d: F.struct(F.when(F.dayofmonth(d["day"]) > 12, _late_date(d["day"], key)).otherwise(
        _early_date(d["day"], key)).alias("day"), d["form"].alias("form")))
    return F.get(F.transform(moved, lambda d: F.coalesce(*[
        F.when(d["form"] == i, F.date_format(d["day"], form)) for i, (_, form) in enumerate(_DATE_FORMS)])), F.lit(0))


def _email(value: Column, key: Column) -> Column:
    """Permute the name before the @, case aside; the domain stays."""
    name = F.lower(F.substring_index(value, "@", 1))
    return F.concat(permute_text(name, F.concat(key, F.lit("email"))), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of a found value, or null if it isn't a valid value of its shape."""
    whole = lambda kind: value.rlike(f"^(?:{SHAPES[kind]})$")
    return F.when(F.contains(value, F.lit("@")), _email(value, key)).when(
        whole("address"), _address(value, key)).when(whole("date"), _date(value, key)).when(
        whole("phone"), _phone(value, key)).when(whole("abroad"), _abroad(value, key)).when(
        whole("social"), _social(value, key)).otherwise(_card(value, key))


def replace_personal_values(docs: DataFrame, key: str, text_col: str = "text",
                            count_col: str | None = None) -> DataFrame:
    """``docs`` with each personal value in the text replaced by its pseudonym.

    ``key`` is the secret; another key gives other pseudonyms. ``count_col``
    names a column to add with the number of values replaced. Numbers that
    fail their check and dates outside 1900 to 2099 stay as they are. Null
    stays null, with a count of 0; all other columns, rows and repeats are
    kept as they come.
    """
    text, secret = F.col(text_col), F.lit(key)
    # One array of (value, pseudonym) per text, made only where a text may hold a value.
    found = F.when(text.rlike(HINT), F.transform(
        F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)),
        lambda value: F.struct(value.alias("old"), pseudonym(value, secret).alias("new"))))
    name = free_name("_found", docs)
    marked = docs.withColumn(name, found)
    between = F.zip_with(F.split(text, PATTERN), name, lambda gap, value: F.concat(
        gap, F.coalesce(value["new"], value["old"], F.lit(""))))
    replaced = marked.withColumn(text_col, F.when(F.size(name) > 0, F.array_join(between, "")).otherwise(text))
    if count_col:
        replaced = replaced.withColumn(count_col, F.coalesce(
            F.size(F.filter(name, lambda value: value["new"].isNotNull())), F.lit(0)))
    return replaced.drop(name)
