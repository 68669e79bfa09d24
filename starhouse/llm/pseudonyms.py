"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Card numbers, phone numbers, social security numbers, IPv4 addresses, dates and e-mail
addresses are validated where their format allows it and replaced by other values of the
same format. A value is permuted by a keyed Feistel network over the range of its format,
so equal values get equal pseudonyms in every document and different ones stay apart.
E-mail addresses and other countries' phone numbers vary in shape; there the network
works on their letters and digits."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "starhouse.pseudonyms.key"
ROUNDS = 8
FIRST_DAY, LAST_DAY = "1900-01-01", "2099-12-31"


def session_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms, from the setting ``starhouse.pseudonyms.key``. A
    session without one draws its own: nobody else can compute its pseudonyms, and they
    link values within this session only."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def keyed(value: Column, key: str, label: str, size: Column | int) -> Column:
    """A keyed pseudo-random number from 0 to ``size`` - 1."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(label), value.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def feistel(number: Column, left: Column | int, right: Column | int, key: str, label: str) -> Column:
    """A keyed permutation of the numbers below ``left * right``: the halves are changed
    in turn, each by a keyed function of the other."""

    def step(pair: Column, turn: Column) -> Column:
        a, b = pair["a"], pair["b"]
        even = F.pmod(turn, F.lit(2)) == 0
        mark = F.concat_ws("/", turn.cast("string"), F.when(even, b).otherwise(a).cast("string"))
        return F.struct(
            F.when(even, F.pmod(a + keyed(mark, key, label, left), F.lit(left))).otherwise(a).alias("a"),
            F.when(even, b).otherwise(F.pmod(b + keyed(mark, key, label, right), F.lit(right))).alias("b"),
        )

    halves = F.struct(F.floor(number / right).cast("long").alias("a"), F.pmod(number, F.lit(right)).cast("long").alias("b"))
    turns = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.aggregate(turns, halves, step, lambda pair: pair["a"] * right + pair["b"])


def permute_digits(digits: Column, length: int, key: str, label: str) -> Column:
    """The digits permuted among all strings of ``length`` digits."""
    low = length // 2
    mixed = feistel(digits.cast("long"), 10 ** (length - low), 10**low, key, label)
    return F.lpad(mixed.cast("string"), length, "0")


def luhn_sum(digits: Column, doubled_from: int) -> Column:
    """Sum of the digits from the right, every other one doubled and its digits added."""
    parts = F.split(F.reverse(digits), "")
    weighed = F.transform(
        F.filter(parts, lambda d: d != ""),
        lambda d, i: F.when(F.pmod(i, F.lit(2)) == doubled_from, F.get(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int"))).otherwise(d.cast("int")),
    )
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d)


def refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order, separators kept."""
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length(shape)),
            lambda i: let(
                F.substring(shape, i, F.lit(1)),
                lambda c: F.when(
                    c.rlike("[0-9]"),
                    F.substring(digits, F.length(F.regexp_replace(F.substring(shape, F.lit(1), i), "[^0-9]", "")), F.lit(1)),
                ).otherwise(c),
            ),
        ),
        "",
    )


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def card(value: Column, key: str) -> Column:
    """Card numbers keep their first digit and a right check digit; others are no cards."""

    def body(digits: Column) -> Column:
        by_length = F.lit(None).cast("string")
        for length in range(13, 20):
            inner = permute_digits(F.substring(digits, 2, length - 2), length - 2, key, f"card{length}")
            payload = F.concat(F.substring(digits, 1, 1), inner)
            check = lambda p: F.concat(p, F.pmod(10 - luhn_sum(p, 0), F.lit(10)).cast("string"))
            by_length = F.when(F.length(digits) == length, let(payload, check)).otherwise(by_length)
        return F.when(F.pmod(luhn_sum(digits, 1), F.lit(10)) == 0, refill(value, by_length)).otherwise(value)

    return let(only_digits(value), body)


def phone(value: Column, key: str) -> Column:
    """North American numbers keep the country code. Area codes and exchanges from 200 on
    stay there, and those below, which are written but not assigned, stay below."""

    def body(digits: Column) -> Column:
        area = F.substring(digits, -10, 3).cast("long")
        rest = F.substring(digits, -7, 7).cast("long")
        least_area, areas = (F.when(area >= 200, x).otherwise(y) for x, y in ((200, 0), (800, 200)))
        least_rest, rests = (F.when(rest >= 2_000_000, x).otherwise(y) for x, y in ((2_000_000, 0), (8_000_000, 2_000_000)))
        number = (area - least_area) * rests + rest - least_rest

        def written(mixed: Column) -> Column:
            parts = ((F.floor(mixed / rests) + least_area, 3), (F.pmod(mixed, rests) + least_rest, 7))
            prefix = F.substring(digits, F.lit(1), F.length(digits) - 10)
            return refill(value, F.concat(prefix, *[F.lpad(p.cast("string"), n, "0") for p, n in parts]))

        return let(feistel(number, areas, rests, key, "phone"), written)

    return let(only_digits(value), body)


def social_security(value: Column, key: str) -> Column:
    """Valid numbers (area 001 to 899 but 666, no zero group or serial) stay valid."""
    area, group, serial = (F.substring(value, a, n).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def written(mixed: Column) -> Column:
        a = F.floor(mixed / (99 * 9999))
        parts = (
            (a + F.when(a >= 665, 2).otherwise(1), 3),
            (F.pmod(F.floor(mixed / 9999), F.lit(99)) + 1, 2),
            (F.pmod(mixed, F.lit(9999)) + 1, 4),
        )
        return F.concat_ws("-", *[F.lpad(p.cast("string"), n, "0") for p, n in parts])

    return let(feistel(number, 898, 99 * 9999, key, "ssn"), written)


def address(value: Column, key: str) -> Column:
    """IPv4 addresses whose first part is 1 to 223 are permuted among themselves, and so
    are the others (this network, multicast and reserved)."""
    parts = F.split(value, r"\.")
    whole = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p.cast("long"))
    host = parts[0].cast("int").between(1, 223)
    # Among the others, 224.0.0.0 is counted right after 0.255.255.255.
    number = whole - F.when(host, 1 << 24).when(whole < 1 << 24, 0).otherwise(223 << 24)

    def written(mixed: Column) -> Column:
        new = mixed + F.when(host, 1 << 24).when(mixed < 1 << 24, 0).otherwise(223 << 24)
        return F.concat_ws(".", *[F.pmod(F.shiftright(new, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])

    return let(feistel(number, F.when(host, 223 << 8).otherwise(33 << 8), 1 << 16, key, "ip"), written)


def permute_days(day: Column, count: int, left: int, right: int, key: str, label: str) -> Column:
    """A keyed permutation of the numbers below ``count``: those below ``left * right``
    are permuted, the few others are cycled apart."""
    whole = left * right
    shift = keyed(F.lit("tail"), key, label, count - whole - 1)
    return F.when(day < whole, feistel(day, left, right, key, label)).otherwise(whole + F.pmod(day - whole + 1 + shift, F.lit(count - whole)))


def day_first(value: Column, key: str) -> Column:
    """Dates like 25/12/1990, whose day is no month, move among the dates of that sort."""
    start = F.lit(FIRST_DAY).cast("date")
    day = F.to_date(F.try_to_timestamp(value, F.lit("dd/MM/yyyy")))
    # Days are counted without the first twelve of each month: 44249 in 2400 months.
    number = F.datediff(day, start) - 12 * ((F.year(day) - 1900) * 12 + F.month(day))

    def written(mixed: Column) -> Column:
        before = lambda month: F.datediff(F.add_months(start, month), start) - 12 * month
        near = F.floor(mixed * 2400 / 44249).cast("int")
        month = F.array_max(F.filter(F.sequence(near - 1, near + 1), lambda m: before(m) <= mixed))
        moved = let(month, lambda m: F.date_add(F.add_months(start, m), (12 + mixed - before(m)).cast("int")))
        return F.date_format(moved, "dd/MM/yyyy")

    return F.when(number.between(0, 44248), let(permute_days(number, 44249, 201, 220, key, "day"), written)).otherwise(value)


def date(value: Column, key: str) -> Column:
    """Real dates from 1900 to 2099 move to another day of that range, written alike. With
    slashes, the month comes first wherever that gives a date."""
    result = value
    for shape, pattern in ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d{4}/", "yyyy/MM/dd"), (r"^\d\d/", "MM/dd/yyyy"), (r"^\d\d\.", "dd.MM.yyyy")):
        day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit(pattern))), F.lit(FIRST_DAY).cast("date"))
        moved = permute_days(day, 73049, 163, 448, key, "date")
        shown = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved.cast("int")), pattern)
        other = day_first(value, key) if pattern == "MM/dd/yyyy" else value
        result = F.when(value.rlike(shape), F.when(day.between(0, 73048), shown).otherwise(other)).otherwise(result)
    return result


LETTERS = "abcdefghijklmnopqrstuvwxyz"


def shuffled(text: Column, context: Column, key: str, label: str) -> Column:
    """``text`` with every letter and digit replaced by one of its kind: a permutation of
    all texts of that shape, and of their small letters alike.

    The characters at even and at odd places are shifted in turn, each half by keyed
    digits drawn from the other half and from ``context``, which does not change."""
    small = F.filter(F.split(F.lower(text), ""), lambda c: c != "")
    number = lambda c: (
        F.when(c.rlike("[a-z]"), F.struct((F.instr(F.lit(LETTERS), c) - 1).cast("long").alias("n"), F.lit(26).alias("of")))
        .when(c.rlike("[0-9]"), F.struct(c.cast("long").alias("n"), F.lit(10).alias("of")))
        .otherwise(F.struct(F.lit(0).cast("long").alias("n"), F.lit(1).alias("of")))
    )

    def turned(numbers: Column, turn: Column) -> Column:
        moves = lambda i: F.pmod(i + turn, F.lit(2)) == 0
        others = F.array_join(F.transform(numbers, lambda x, i: F.when(moves(i), F.lit("")).otherwise(x["n"].cast("string"))), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(label), turn.cast("string"), context, others), 512)
        drawn = lambda digits, i: F.conv(F.substring(digits, (F.pmod(i * 5, F.lit(121)) + 1).cast("int"), F.lit(8)), 16, 10).cast("long")
        shift = lambda digits: F.transform(
            numbers, lambda x, i: F.struct(F.when(moves(i), F.pmod(x["n"] + drawn(digits, i), x["of"])).otherwise(x["n"]).alias("n"), x["of"].alias("of"))
        )
        return let(digest, shift)

    mixed = F.aggregate(F.array(*[F.lit(i) for i in range(6)]), F.transform(small, number), turned)
    written = lambda x, c: (
        F.when(x["of"] == 1, c)
        .when(x["of"] == 10, x["n"].cast("string"))
        .when(c.rlike("[A-Z]"), F.upper(F.substring(F.lit(LETTERS), (x["n"] + 1).cast("int"), F.lit(1))))
        .otherwise(F.substring(F.lit(LETTERS), (x["n"] + 1).cast("int"), F.lit(1)))
    )
    return F.array_join(F.zip_with(mixed, F.filter(F.split(text, ""), lambda c: c != ""), written), "")


def email(value: Column, key: str) -> Column:
    """The local part and the domain's first label are permuted, the rest of the domain
    stays. Capital letters make no difference."""
    shown = F.regexp_extract(value, r"^[^@]*@[^.]*(.*)$", 1)
    hidden = F.substring(value, F.lit(1), F.length(value) - F.length(shown))
    return F.concat(shuffled(hidden, F.lower(shown), key, "email"), shown)


def other_phone(value: Column, key: str) -> Column:
    """Numbers of other countries, and those without separators, keep their first digits
    (the country code, or the leading zero) and their separators."""
    start = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-])|\+\d\d|0)?", 0)
    rest = F.substring(value, F.length(start) + 1, F.length(value))
    return F.concat(start, shuffled(rest, start, key, "phone"))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: where it is found and how it is rewritten."""

    name: str
    pattern: str
    rewrite: Callable[[Column, str], Column]


BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
KINDS = (
    Kind("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9.-]*\.[A-Za-z]{2})[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+", email),
    Kind("ip", rf"(?<![\d.]){BYTE}(?:\.{BYTE}){{3}}(?!\.?\d)", address),
    Kind("phone", r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)", phone),
    Kind(
        "other phone",
        r"(?<![\w+.-])(?:\+[1-9]\d{0,2}(?:[ .-]?\(?\d{1,5}\)?){2,5}|0\d{2,4}[ -]\d{3,4}[ -]?\d{3,4}|[2-9]\d{9})(?![\w-])",
        other_phone,
    ),
    Kind("ssn", r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])", social_security),
    Kind("date", r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!(?!T\d\d)[\w/-])", date),
    Kind("card", r"(?<![\w-])[1-9](?:[ -]?\d){12,18}(?![\w-])", card),
)


def with_pseudonyms(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; all other columns and all
    rows are kept.

    The text is cut at its findings, each finding is rewritten by the first kind whose
    whole pattern it matches, and the pieces are joined again. Findings that fail their
    kind's check (a card number's check digit, a day that does not exist) stay as they
    are. Findings may be of any length. A null text stays null, an empty one empty. Whoever holds ``key`` can recompute
    the pseudonyms, so it must be secret and not empty."""
    if not key:
        raise ValueError("pseudonyms need a secret key")
    # All kinds but e-mail addresses start with one of few characters, which is tested first.
    anything = f"{KINDS[0].pattern}|(?=[0-9+(])(?:{'|'.join(k.pattern for k in KINDS[1:])})"

    def rewritten(value: Column) -> Column:
        result = value
        for kind in reversed(KINDS):
            # A finding stands alone here, so the conditions on its surroundings hold.
            result = F.when(value.rlike(f"^(?:{kind.pattern})$"), kind.rewrite(value, key)).otherwise(result)
        return result

    text = F.col(f"`{text_col}`")
    found = F.transform(F.regexp_extract_all(text, F.lit(anything), F.lit(0)), rewritten)
    between = F.split(text, anything, -1)
    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda a, b: F.concat(a, b))
    joined = F.concat(F.array_join(pairs, ""), F.element_at(between, -1))
    return docs.withColumn(text_col, F.when(text.rlike("[0-9@]") & text.rlike(anything), joined).otherwise(text))
