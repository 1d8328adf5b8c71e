"""Format-preserving pseudonyms for personal data, in SQL functions only.

Values that pass their check (card numbers by check digit, addresses by range, dates
by the calendar) are permuted within their own format by a keyed Feistel network:
digits stay digits, letters stay letters, a valid card number or date stays valid.
The same value gives the same pseudonym in every document, so records stay linked,
and different values never collide.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.corpus import read_corpus

#: Names the session's setting that holds the secret key.
KEY_SETTING = "spark.barforge.pseudonyms.key"
ROUNDS = 8
FIRST_DAY = "1900-01-01"
#: Days from 1900 to 2099, as a product of two factors for the two halves.
DAYS = (17, 4297)

#: With the lengths that addresses can have, so that no text makes a search long or deep.
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,125}\.[A-Za-z]{2,63}"
SECRET = r"(?i:token|secret|password|api_?key)\s*[=:]\s*[\"'][^\"'\s]{8,}[\"']"
DATE = (
    r"(?<![\d.-])(?:19|20)\d\d-\d\d-\d\d(?![\d-])"
    r"|(?<![\d./-])\d{1,2}(?:/\d{1,2}/|\.\d{1,2}\.|-\d{1,2}-)(?:19|20)\d\d(?![\d/-]|\.\d)"
)
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
PHONE = (
    r"(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
    # without brackets or a plus, area code and exchange must be ones that exist: neither starts with 0 or 1
    r"|(?<![\d.-])(?:1[ .-])?[2-9]\d\d(?:-[2-9]\d\d-|\.[2-9]\d\d\.| [2-9]\d\d[ -])\d{4}(?![\d-]|\.\d)"
)
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"\d(?:[ -]?\d){12,18}"
#: Digit groups in a row, up to where a value of another kind starts. A card may stand
#: among them beside an expiry date, a security code or another number.
RUN = rf"(?<!\d)\d(?:[ -](?!{'|'.join((EMAIL, DATE, ADDRESS, PHONE, SOCIAL))})\d|\d){{12,}}+"
#: How issuers group card numbers, for cards beside other digits. The longer numbers
#: come first, since a security code beside a shorter one looks alike.
GROUPINGS = (
    r"(?:5[06-8]|6\d)\d\d(?:[ -]\d{4}){3}[ -]\d{3}",
    r"\d{13,19}|(?:[3-6]\d|2[2-7])\d\d(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}|[3-6]\d{7}[ -]\d{8}|[56]\d{5}[ -]\d{7,13}"
    r"|4\d{3}(?:[ -]\d{3}){3}|[56]\d{3}[ -]\d{4}[ -]\d{5}|1\d{3}[ -]\d{5}[ -]\d{6}|[3-6]\d(?:[ -]\d\d){7}",
)
ANY = "|".join((EMAIL, SECRET, DATE, ADDRESS, PHONE, SOCIAL, RUN))


def permute(values: Column, sizes: Column, key: str) -> Column:
    """A keyed permutation of an array of numbers, each below its size.

    Even and odd places are the halves of the network: in each round one half is
    shifted by amounts drawn from the key and the other half.
    """

    def one_round(state: Column, i: Column) -> Column:
        other = F.filter(state, lambda x, at: at % 2 != i % 2)
        seed = F.concat_ws(",", F.lit(key), i.cast("string"), F.transform(other, lambda x: x.cast("string")))

        def shift(x: Column, at: Column) -> Column:
            drawn = F.conv(F.substring(F.sha2(F.concat_ws("/", seed, at.cast("string")), 256), 1, 12), 16, 10).cast("long")
            return F.when(at % 2 == i % 2, (x + drawn) % F.get(sizes, at)).otherwise(x)

        return F.transform(state, shift)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), values, one_round)


def permute_text(value: Column, key: str, hex_letters: bool = False) -> Column:
    """Permute a text's characters among digits, small and capital letters, each in
    its own class; other characters stay."""
    letters = 6 if hex_letters else 26
    classes = (("^[0-9]$", 48, 10), ("^[a-z]$", 97, letters), ("^[A-Z]$", 65, letters))

    def pick(c: Column, of: Callable[[int, int], Column]) -> Column:
        digit, small, capital = (F.when(c.rlike(pattern), of(first, size)) for pattern, first, size in classes)
        return F.coalesce(digit, small, capital)

    chars = F.filter(F.split(value, ""), lambda c: c != "")
    moving = F.filter(chars, lambda c: c.rlike("^[0-9A-Za-z]$"))
    numbers = F.transform(moving, lambda c: pick(c, lambda first, size: F.ascii(c).cast("long") - first))
    sizes = F.transform(moving, lambda c: pick(c, lambda first, size: F.lit(size).cast("long")))
    new = F.zip_with(moving, permute(numbers, sizes, key), lambda c, x: pick(c, lambda first, size: F.char(x + first)))
    # the format's own characters are laid around the new ones, so they don't matter for the value
    gaps = F.split(value, "[0-9A-Za-z]", -1)
    return F.array_join(F.flatten(F.zip_with(gaps, new, lambda gap, c: F.array(gap, F.coalesce(c, F.lit(""))))), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return value.rlike(f"^{CARD}$") & F.call_function("luhn_check", _digits(value))


def _around(text: Column, pattern: Column) -> Column:
    """The text cut into what matches the pattern and what lies between."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    return F.flatten(F.zip_with(F.split(text, pattern, -1), found, lambda a, b: F.array(a, F.coalesce(b, F.lit("")))))


def _single_values(value: Column) -> Column:
    """A run of digit groups cut into the cards in it and the digits between; any
    other value, or a run that is one card in a grouping of its own, as it is."""
    starts = [F.regexp_extract_all(value, F.lit(rf"(?<!\d)(?=({g})(?!\d))"), F.lit(1)) for g in GROUPINGS]
    cards = F.array_distinct(F.filter(F.concat(*starts), _is_card))
    pattern = F.concat(F.lit(r"(?<!\d)(?:"), F.array_join(cards, "|"), F.lit(r")(?!\d)"))
    return F.when(value.rlike(f"^(?:{RUN})$") & (F.size(cards) > 0), _around(value, pattern)).otherwise(F.array(value))


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted, and the last one makes the check right."""
    head = permute_text(F.left(value, F.length(value) - 1), key)
    last = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(_digits(head), d)))
    return F.concat(head, F.get(last, F.lit(0)))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    moved = permute(parts, F.transform(parts, lambda x: F.lit(256).cast("long")), key)
    return F.array_join(F.transform(moved, lambda x: x.cast("string")), ".")


def _parse(value: Column, order: str) -> Column:
    """The day that a date means, or null; any separator will do."""
    return F.to_date(F.try_to_timestamp(F.regexp_replace(value, "[./]", "-"), F.lit(order)))


def _other_day(day: Column, key: str) -> Column:
    low = F.lit(DAYS[1]).cast("long")
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
    moved = permute(F.array(F.floor(number / low), number % low), F.array(*[F.lit(x).cast("long") for x in DAYS]), key)
    new = F.get(moved, F.lit(0)) * low + F.get(moved, F.lit(1))
    return F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int"))


def _date(value: Column, key: str) -> Column:
    """Another date written the same way, or the value itself if no calendar has it.

    The day comes first where both orders are possible. Dates that only make sense
    with the month first are permuted among themselves: the permutation is repeated
    until the day is again above 12, so they never meet a date of the other order.
    """
    year_first, day_first, month_first = (_parse(value, order) for order in ("yyyy-M-d", "d-M-yyyy", "M-d-yyyy"))
    again = F.aggregate(
        F.sequence(F.lit(1), F.lit(60)),
        _other_day(month_first, key),
        lambda day, _: F.when(F.dayofmonth(day) > 12, day).otherwise(_other_day(day, key)),
    )
    padded = value.rlike(r"^\d\d\D\d\d\D")
    write = lambda day, long, short: F.when(padded, F.date_format(day, long)).otherwise(F.date_format(day, short))
    new = (
        F.when(value.rlike(r"^\d{4}"), F.date_format(_other_day(year_first, key), "yyyy-MM-dd"))
        .when(day_first.isNotNull(), write(_other_day(day_first, key), "dd-MM-yyyy", "d-M-yyyy"))
        .when(month_first.isNotNull(), write(again, "MM-dd-yyyy", "M-d-yyyy"))
    )
    return F.coalesce(F.replace(new, F.lit("-"), F.regexp_extract(value, r"\D", 0)), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself if it fails its check."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    name = F.substring_index(value, "@", 1)
    quoted = F.regexp_extract(value, "[\"']([^\"']+)[\"']", 1)
    before = F.regexp_extract(value, "^([^\"']*[\"'])", 1)
    return (
        F.when(whole(EMAIL), F.concat(permute_text(name, key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(whole(SECRET), F.concat(before, F.when(quoted.rlike("^[0-9a-fA-F]+$"), permute_text(quoted, key, True)).otherwise(permute_text(quoted, key)), F.right(value, F.lit(1))))
        .when(whole(DATE), _date(value, key))
        .when(whole(ADDRESS), F.when(F.forall(F.split(value, r"\."), lambda x: x.cast("int") < 256), _address(value, key)).otherwise(value))
        .when(whole(SOCIAL) | whole(PHONE), permute_text(value, key))
        .when(_is_card(value), _card(value, key))
        .otherwise(value)
    )


def pseudonymise(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text``; a new column ``n_replaced`` counts it.

    Null texts stay null with a count of 0. A column named ``n_replaced`` is
    replaced; all others are unchanged.
    """
    t = F.col(text)
    found = F.regexp_extract_all(t, F.lit(ANY), F.lit(0))
    pairs = F.transform(found, lambda x: F.transform(_single_values(x), lambda y: F.struct(y.alias("old"), pseudonym(y, key).alias("new"))))
    joined = F.array_join(F.flatten(F.zip_with(F.split(t, ANY, -1), F.col("_found"), lambda a, b: F.array(a, F.coalesce(F.array_join(b["new"], ""), F.lit(""))))), "")
    changed = F.size(F.filter(F.flatten("_found"), lambda x: x["old"] != x["new"])).cast("long")
    may_hold = t.rlike("[@0-9]|(?i:token|secret|password|key)")
    return (
        documents.withColumn("_found", F.when(may_hold, pairs))
        .withColumn(text, F.when(F.size("_found") > 0, joined).otherwise(t))
        .withColumn("n_replaced", F.greatest(F.coalesce(changed, F.lit(0).cast("long")), F.lit(0).cast("long")))
        .drop("_found")
    )


def document_pseudonyms(spark: SparkSession, table_root: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms.

    The key is the session's setting ``spark.barforge.pseudonyms.key``. Without it
    each call draws a key of its own, so that nobody can undo the pseudonyms.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)
    documents = read_corpus(spark, table_root, "documents")
    return pseudonymise(documents, key).select("doc_id", "text", "n_replaced")
