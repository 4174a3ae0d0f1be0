"""Personal data replaced by format-preserving pseudonyms from a keyed Feistel network.

Values that pass their format's validation (card numbers by check digit,
addresses by range, dates by the calendar) are permuted within that format by a
secret key. The same value gets the same pseudonym in every document, so links
between documents survive, and only the key leads back. Everything here is a
built-in Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.llm.expressions import once

ROUNDS = 8
#: Dates from FIRST_DAY on; their number is the product of the two radices.
FIRST_DAY, DATE_RADICES = "1900-01-01", (270, 271)
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _noise(key: str, name: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(name), turn.cast("string"), half.cast("string")), 256)


def permute_number(value: Column, radices: tuple[int, int], key: str, name: str) -> Column:
    """A keyed permutation of the whole numbers below the product of ``radices``."""
    high, low = radices

    def turn(halves: Column, i: Column) -> Column:
        noise = lambda half: F.conv(F.substring(_noise(key, name, i, half), 1, 12), 16, 10).cast("long")
        a = F.when(i % 2 == 0, (halves["a"] + noise(halves["b"])) % high).otherwise(halves["a"])
        b = F.when(i % 2 == 1, (halves["b"] + noise(halves["a"])) % low).otherwise(halves["b"])
        return F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))

    value = value.cast("long")
    start = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda h: h["a"] * low + h["b"])


def permute_text(value: Column, key: str, name: str) -> Column:
    """A keyed permutation of the texts of one shape: digits and letters change within their kind, marks stay.

    The two halves are shifted in turn by a key stream that depends on the other.
    """
    half = F.floor(F.length(value) / 2).cast("int")

    def shifted(part: Column, noise: Column) -> Column:
        def letter(c: Column, k: Column) -> Column:
            step = F.conv(F.substring(noise, k % 62 + 1, F.lit(3)), 16, 10).cast("int")
            within = lambda first, count: F.char((F.ascii(c) - ord(first) + step) % count + ord(first))
            return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", 26))
                    .when(c.between("A", "Z"), within("A", 26)).otherwise(c))
        return F.array_join(F.transform(F.split(part, ""), letter), "")

    def turn(halves: Column, i: Column) -> Column:
        a = F.when(i % 2 == 0, shifted(halves["a"], _noise(key, name, i, halves["b"]))).otherwise(halves["a"])
        b = F.when(i % 2 == 1, shifted(halves["b"], _noise(key, name, i, halves["a"]))).otherwise(halves["b"])
        return F.struct(a.alias("a"), b.alias("b"))

    start = F.struct(F.substring(value, F.lit(1), half).alias("a"),
                     F.substring(value, half + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda h: F.concat(h["a"], h["b"]))


def _regrouped(new: Column, value: Column) -> Column:
    """The letters and digits of ``new`` at the places that those of ``value`` have between its separators."""
    place = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^A-Za-z0-9]", ""))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike("[A-Za-z0-9]"), F.substring(new, place(i), F.lit(1))).otherwise(c)), "")


def _card(value: Column, key: str) -> Column:
    """Another card number with the same first digit and separators, its check digit set anew."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.concat(F.substring(digits, 1, 1), permute_text(
        F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    whole = once(body, lambda b: F.concat(b, F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function(
        "luhn_check", F.concat(b, d.cast("string"))))[0].cast("string")))
    return once(whole, lambda new: _regrouped(new, value))


def _card_within(value: Column, key: str) -> Column:
    """``value`` with the card number in it replaced: all of it, or all but its last or its first group of digits."""
    digits = lambda part: F.regexp_replace(part, "[^0-9]", "")
    parts = F.array(value, F.regexp_extract(value, r"^(.*)[ -]\d+$", 1), F.regexp_extract(value, r"^\d+[ -](.*)$", 1))
    valid = F.filter(parts, lambda part: F.length(digits(part)).between(13, 19) & F.call_function("luhn_check", digits(part)))
    return once(F.get(valid, F.lit(0)), lambda card: F.when(
        card.isNotNull(), F.replace(value, card, _card(card, key))).otherwise(value))


def _remainder(code: Column) -> Column:
    """``code`` modulo 97, with A counting as 10 and Z as 35, as account numbers are checked."""
    number = lambda c: F.when(c.between("0", "9"), F.ascii(c) - ord("0")).otherwise(F.ascii(c) - ord("A") + 10)
    return F.aggregate(F.filter(F.split(code, ""), lambda c: c != ""), F.lit(0), lambda rest, c: once(
        number(c), lambda n: (rest * F.when(n < 10, 10).otherwise(100) + n) % 97))


def _account(value: Column, key: str) -> Column:
    """Another international account number of the same country with right check digits."""
    code = F.regexp_replace(value, " ", "")
    country, own = F.substring(code, 1, 2), F.substring(code, F.lit(5), F.length(code))
    valid = _remainder(F.concat(own, F.substring(code, 1, 4))) == 1
    new = once(permute_text(own, key, "account"), lambda other: F.concat(
        country, F.lpad((98 - _remainder(F.concat(other, country, F.lit("00")))).cast("string"), 2, "0"), other))
    return F.when(valid, once(new, lambda other: _regrouped(other, value))).otherwise(value)


def _person(value: Column, key: str) -> Column:
    """Another national id among those that can be given out: no part is all zeros, the first is neither 666 nor over 899."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def written(n: Column) -> Column:
        first = F.floor(n / (99 * 9999)) + 1
        return F.format_string("%03d-%02d-%04d", (first + F.when(first >= 666, 1).otherwise(0)).cast("long"),
                               (F.floor(n / 9999) % 99 + 1).cast("long"), n % 9999 + 1)
    return F.when(valid, once(permute_number(number, (898 * 99, 9999), key, "person"), written)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Another number of the same country, whatever marks stand between its digits; what has too few or too many stays."""
    country = F.regexp_extract(value, r"^(?:\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d))?", 0)
    own, digits = F.substring(value, F.length(country) + 1, F.length(value)), lambda part: F.regexp_replace(part, "[^0-9]", "")
    return F.when(F.length(digits(value)).between(8, 15), F.concat(country, once(
        permute_text(digits(own), key, "phone"), lambda new: _regrouped(new, own)))).otherwise(value)


def _email(value: Column, key: str) -> Column:
    """Another name at the same host, in small letters, as addresses are the same in any case."""
    name, host = (F.lower(F.substring_index(value, "@", side)) for side in (1, -1))
    return F.concat_ws("@", permute_text(name, key, "email"), host)


def _address(value: Column, key: str) -> Column:
    part = F.split(value, r"\.").cast("array<long>")
    number = ((part[0] * 256 + part[1]) * 256 + part[2]) * 256 + part[3]
    return once(permute_number(number, (65536, 65536), key, "address"), lambda other: F.concat_ws(
        ".", *[(F.shiftright(other, s) % 256).cast("string") for s in (24, 16, 8, 0)]))


def _other_day(day: Column, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")
    number = F.datediff(day, first)
    return F.when(number.isNotNull(), F.date_add(first, permute_number(number, DATE_RADICES, key, "date").cast("int")))


def _written_date(value: Column, key: str) -> Column:
    """Another day, written with the name of its month as ``value`` is; the same day as for the date in digits."""
    number = lambda pattern: F.regexp_extract(value, pattern, 0)
    name = number("[A-Z][a-z]+")
    month = F.floor(F.instr(F.lit("".join(MONTHS)), F.substring(name, 1, 3)) / 3) + 1
    day = F.concat_ws("-", number(r"\d{4}"), month.cast("string"), number(r"(?<!\d)\d\d?(?!\d)")).try_cast("date")

    def written(other: Column) -> Column:
        of_month = F.dayofmonth(other)
        ending = (F.when(of_month.isin(11, 12, 13), "th").when(of_month % 10 == 1, "st").when(of_month % 10 == 2, "nd")
                  .when(of_month % 10 == 3, "rd").otherwise("th"))
        # The year goes first and the name last, as a new name or day must not be taken for another part.
        new = F.regexp_replace(value, F.lit(r"\d{4}"), F.date_format(other, "yyyy"))
        new = F.regexp_replace(new, F.lit(r"(?<!\d)\d\d?(?!\d)"), of_month.cast("string"))
        new = F.regexp_replace(new, F.lit(r"(?<=\d)(?:st|nd|rd|th)"), ending)
        return F.replace(new, name, F.date_format(other, "MMMM").substr(F.lit(1), F.when(
            F.length(name) > 3, 9).otherwise(3)))
    return F.coalesce(once(_other_day(day, key), written), value)


def _date(value: Column, key: str) -> Column:
    """Another day in the same notation; what is no day of the calendar stays.

    A day and month that could be read either way are read as day first.
    """
    mark, part = F.regexp_extract(value, "[-/.]", 0), F.split(value, "[-/.]")

    def moved(order: str) -> Column:
        year, month, day = (part[order.index(x)] for x in "ymd")
        written = "-".join({"y": "yyyy", "m": "MM", "d": "dd"}[x] for x in order)
        return F.date_format(_other_day(F.concat_ws("-", year, month, day).try_cast("date"), key), written)

    found = F.when(F.length(part[0]) == 4, moved("ymd")).otherwise(F.coalesce(moved("dmy"), moved("mdy")))
    return F.coalesce(F.replace(found, F.lit("-"), mark), value)


@dataclass(frozen=True)
class Format:
    """A kind of value: how it looks, its pseudonym under a key (itself, if it is not valid), and a mark it always has."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, str], Column]
    mark: str = ""


def _inner(pattern: str, name: str) -> Callable[[Column, str], Column]:
    """Permutes what the second group of ``pattern`` holds, between the first and the third."""
    part = lambda value, k: F.regexp_extract(value, pattern, k)
    return lambda value, key: F.concat(part(value, 1), permute_text(part(value, 2), key, name), part(value, 3))


_MONTH = ("(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?"
          "|Nov(?:ember)?|Dec(?:ember)?)")
#: Beginnings of access tokens that are secret without a word before them.
_TOKEN = r"(?:AKIA[A-Z0-9]{16}|(?:gh[oprsu]_|github_pat_|glpat-|sk_live_|xox[abprs]-)[\w-]{16,})(?![\w-])"
#: Usual ways to write a card number. Where one begins, no number before it may run on into it.
_CARD = r"(?:\d{13,19}|(?:\d{4}[ -]){3}\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
#: Replaced one after the other. A match starts at the edge of a word only; a look at its first letter is quicker
#: than a look behind and so comes before it.
FORMATS = (
    Format("email", r"(?=[\w.%+-])(?<![\w.%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}",
           _email, "@"),
    Format("secret", r"(?=[aAgpPsStTx])(?<!\w)(?:(?i:password|passwd|secret|token|api_?key)\s?[=:]\s?[\"']?[\w+/=-]{6,}|" + _TOKEN + ")",
           _inner(r"^(AKIA|gh[oprsu]_|github_pat_|glpat-|sk_live_|xox[abprs]-|[^=:]*[=:]\s?[\"']?)(.*)()$", "secret")),
    Format("address", r"(?=\d)(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)", _address),
    Format("date", r"(?=\d)(?<![\w./-])(?:(?:19|20)\d\d(?:-\d\d-|/\d\d/|\.\d\d\.)\d\d"
                   r"|\d\d(?:-\d\d-|/\d\d/|\.\d\d\.)(?:19|20)\d\d)(?:(?=T\d\d)|(?![\w/-]|\.\d))", _date),
    Format("written date", r"(?=[\dJFMASOND])(?<![\w.-])(?:\d\d?(?:st|nd|rd|th)? " + _MONTH + r",? |" + _MONTH
           + r" \d\d?(?:st|nd|rd|th)?,? )(?:19|20)\d\d(?!\w)", _written_date),
    Format("person", r"(?=\d)(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-]|\.\d)", _person, "-"),
    # Account numbers go together with cards, as a part of one can look like a card.
    # After four groups of four there may be a short last group of the card, or another number.
    Format("card", r"(?=[A-Z]{2}\d\d)(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)"
           r"|(?=\d)(?<![\w.+-])(?:\d{13,19}|(?:\d{4}[ -]){3}\d{4}(?:[ -]\d{1,3}|[ -]\d{4}(?![ -]?\d))?"
                   r"|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{6}[ -]\d{13}|\d(?:\d|[ -](?!" + _CARD + r")\d){12,18})(?![\w-]|\.\d)",
           lambda value, key: F.when(value.rlike("^[A-Z]"), _account(value, key)).otherwise(_card_within(value, key))),
    Format("phone", r"(?=[+(\d])(?<![\w.])(?:\+[1-9]\d{7,14}|\+[1-9]\d{0,2}(?:[ .-]?\(\d{1,5}\)|[ .-]\d{1,5}){2,5}|(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?![\w-]|\.\d)",
           _phone),
)


def replace_values(text: Column, form: Format, key: str) -> Column:
    """``text`` with the values of one format replaced; other text and nulls stay as they are."""
    found, between = F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0)), F.split(text, form.pattern, -1)
    replaced = F.transform(found, lambda value, i: F.concat(form.pseudonym(value, key), between[i + 1]))
    return F.when(text.contains(form.mark) & text.rlike(form.pattern), F.concat(between[0], F.array_join(replaced, ""))).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", formats: tuple[Format, ...] = FORMATS) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced under ``key``.

    Rows, other columns, and null, empty and clean texts stay as they are. The
    key must be kept secret and the same for all tables that are to stay linked.
    """
    for form in formats:
        docs = docs.withColumn(text_col, replace_values(F.col(text_col), form, key))
    return docs
