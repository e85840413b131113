"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What each kind of value looks like. Earlier kinds win where two would match.
KINDS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "ip": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)",
    "date": r"(?<!\d)(?:1[89]|2[01])\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d)",
    "secret": r"(?<![0-9A-Za-z])(?=[a-fA-F]*\d)[0-9a-fA-F]{32,}(?![0-9A-Za-z])",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)",
}
#: A run of digits that may hold card numbers, up to a value of another kind. No group of a card number has 20 digits.
KINDS["card"] = rf"(?<!\d)(?!\d{{20}})\d(?:(?:[ -](?!\d{{20}}|{'|'.join(KINDS.values())}))?\d){{12,}}+"
ANY = "|".join(KINDS.values())
#: Days of the Gregorian calendar's 400-year cycle, 1800 to 2199, as a product of two factors.
DAY_FACTORS = (189, 773)


def keyed(key: str, *parts: Column) -> Column:
    """A number below 2^60 that depends on the key and on every part."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, left_size: Column, right_size: Column, key: str, tweak: Column) -> Column:
    """A keyed permutation of pairs below (``left_size``, ``right_size``): a Feistel network.

    Rounds shift one half by a keyed function of the other, in turn, so that sizes
    may differ and each result has exactly one source. ``tweak`` selects the
    permutation.
    """

    def turn(state: Column, i: Column) -> Column:
        first = F.pmod(state["l"] + keyed(key, tweak, i, state["r"]), left_size)
        second = F.pmod(state["r"] + keyed(key, tweak, i, state["l"]), right_size)
        even = i % 2 == 0
        return F.struct(
            F.when(even, first).otherwise(state["l"]).alias("l"), F.when(even, state["r"]).otherwise(second).alias("r")
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_digits(digits: Column, key: str, tweak: Column) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    done = permute(digits.substr(F.lit(1), half), digits.substr(half + 1, rest), power(half), power(rest), key, tweak)
    return F.concat(F.lpad(done["l"].cast("string"), half, "0"), F.lpad(done["r"].cast("string"), rest, "0"))


def luhn_sum(digits: Column) -> Column:
    """The sum that card numbers make a multiple of ten: from the right, every second digit doubled."""
    places = F.split(F.reverse(digits), "")

    def worth(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return value - F.when(value > 9, 9).otherwise(0)

    return F.aggregate(F.transform(places, worth), F.lit(0), lambda total, x: total + x)


def cut_cards(value: Column) -> Column:
    """A matched value in parts, so that each card number in a longer run of digits is a part of its own.

    Expiry dates, security codes and other numbers may stand before or after it.
    From each group of digits on, the longest valid number is taken. One that isn't
    the whole run must have groups of three digits or more, since lists of small
    numbers would often pass the check by chance.
    """
    tokens = F.regexp_extract_all(value, F.lit(r"(\d+|[ -])"), 1)
    text = lambda first, last: F.array_join(F.slice(tokens, first, last - first + 1), "")
    valid = lambda run: (
        run.rlike(r"^\d(?:[ -]?\d){12,18}$")
        & ((run == value) | run.rlike(r"^\d{3,}(?:[ -]\d{3,})*$"))
        & (luhn_sum(F.regexp_replace(run, r"\D", "")) % 10 == 0)
    )

    def step(state: Column, i: Column) -> Column:
        lasts = F.sequence(F.least(i + 36, F.size(tokens)), i, F.lit(-1))
        last = F.get(F.filter(lasts, lambda j: valid(text(i, j))), F.lit(0))
        found = F.struct(
            F.concat(state["parts"], F.array(text(state["rest"], i - 1), text(i, last))).alias("parts"),
            (last + 1).alias("rest"),
        )
        return F.when((i >= state["rest"]) & (i % 2 == 1) & last.isNotNull(), found).otherwise(state)

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(1).alias("rest"))
    finish = lambda state: F.concat(state["parts"], F.array(text(state["rest"], F.size(tokens))))
    cut = F.aggregate(F.sequence(F.lit(1), F.size(tokens)), start, step, finish)
    return F.when(value.rlike(r"^\d+(?:[ -]\d+)+$") & ~value.rlike(f"^(?:{KINDS['date']})$"), cut).otherwise(F.array(value))


def refill(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced by ``digits`` in order, and all else in place."""
    return F.array_join(
        F.zip_with(F.split(layout, r"\d"), F.split(digits, ""), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), ""
    )


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value, or the value itself if it isn't valid."""
    digits = F.regexp_replace(value, r"\D", "")
    body = digits.substr(F.lit(1), F.length(digits) - 1)
    moved = permute_digits(body, key, F.lit("card"))
    check = F.pmod(-luhn_sum(F.concat(moved, F.lit("0"))), F.lit(10)).cast("string")
    card = F.when(F.length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0), refill(value, F.concat(moved, check))).otherwise(value)

    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])|^\+\d", 0)
    local = value.substr(F.length(country) + 1, F.length(value))
    phone = F.concat(country, refill(local, permute_digits(F.regexp_replace(local, r"\D", ""), key, F.lit("phone"))))

    octet = lambda i: F.split(value, r"\.")[i].cast("int")
    pair = permute(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), F.lit(65536), F.lit(65536), key, F.lit("ip"))
    halves = [(pair[side] / 256, pair[side] % 256) for side in ("l", "r")]
    ip = F.concat_ws(".", *[F.floor(x).cast("string") for half in halves for x in half])

    start = F.lit("1800-01-01").cast("date")
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), start)
    spread = permute(F.floor(day / DAY_FACTORS[1]), day % DAY_FACTORS[1], *map(F.lit, DAY_FACTORS), key, F.lit("date"))
    date = F.date_add(start, (spread["l"] * DAY_FACTORS[1] + spread["r"]).cast("int")).cast("string")

    code = F.sha2(F.concat(F.lit(key + "|text|"), F.lower(value)), 256)
    email = F.concat(F.lit("user"), F.substring(code, 1, 12), F.lit("@"), F.lit("example.invalid"))
    secret = F.substring(F.repeat(code, F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))

    shown = {"email": email, "ip": ip, "date": F.coalesce(date, value), "secret": secret, "phone": phone, "card": card}
    out = F.lit(None).cast("string")
    for kind, pattern in reversed(KINDS.items()):
        out = F.when(value.rlike(f"^(?:{pattern})$"), shown[kind]).otherwise(out)
    return F.coalesce(out, value)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", replaced_col: str = "n_replaced") -> DataFrame:
    """``docs`` with personal values in ``text_col`` replaced, and their number in ``replaced_col``.

    Card numbers (13 to 19 digits whose check digit is right, also next to other numbers), telephone numbers with a country code, IPv4
    addresses and ISO dates are permuted within their format by a Feistel network
    under ``key``: separators stay, valid card numbers stay valid, dates stay dates.
    E-mail addresses and long hexadecimal secrets, which have no such format, get
    a keyed digest. Other long numbers and impossible dates stay. Equal values get equal pseudonyms in every document.

    Null texts stay null with 0 replacements, and texts without such values stay as
    they are. Rows are treated one by one, whatever their length; other columns stay.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(f"({ANY})"), 1)
    between = F.split(text, ANY)
    parts = F.transform(found, cut_cards)
    renamed = F.transform(parts, lambda own: F.transform(own, lambda value: pseudonym(value, key)))
    joined = F.array_join(
        F.zip_with(between, renamed, lambda gap, own: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(F.array_join(own, ""), F.lit("")))), ""
    )
    replaced = F.size(F.filter(F.zip_with(F.flatten(parts), F.flatten(renamed), lambda old, new: old != new), lambda differs: differs))
    some = text.rlike(ANY)
    return docs.withColumns(
        {text_col: F.when(some, joined).otherwise(text), replaced_col: F.when(some, replaced).otherwise(0)}
    )
