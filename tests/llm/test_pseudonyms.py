"""All personal data here is made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from starhouse.llm import pseudonyms
from tests.llm.odd_rows import ODD_TEXTS, documents


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


FORMATS = {
    "4329584978766425": r"4\d{15}", "4329 5849 7876 6425": r"4\d{3}( \d{4}){3}", "25.86.162.211": r"\d+\.\d+\.\d+\.\d+",
    "+1 (749) 555-8363": r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", "123-45-6789": r"\d{3}-\d\d-\d{4}", "1999-02-28": r"\d{4}-\d\d-\d\d",
    "31.12.1999": r"\d\d\.\d\d\.\d{4}", "ann.lee7@mail.example.com": r"[a-z]{3}\.[a-z]{3}\d@[a-z]{4}\.example\.com",
}


def test_values_keep_their_format_and_links(spark):
    texts = [f"see {v}, or {v}." for v in FORMATS] + [f"É {v}" for v in FORMATS]
    got = [r["text"] for r in pseudonyms.with_pseudonyms(documents(spark, texts), "k").orderBy("doc_id").collect()]
    for i, (value, shape) in enumerate(FORMATS.items()):
        found = re.fullmatch(rf"see ({shape}), or ({shape})\.", got[i])
        assert found, got[i]
        new = re.fullmatch(rf"É ({shape})", got[i + len(FORMATS)])[1]
        assert value != new and got[i] == f"see {new}, or {new}."
        if value.startswith("4"):
            assert luhn(re.sub(r"\D", "", new))
    other = pseudonyms.with_pseudonyms(documents(spark, texts[:1]), "another key").first()["text"]
    assert other != got[0]


def test_phone_numbers_with_unassigned_codes_are_hidden(spark):
    numbers = ["+1 (017) 555-7713", "(749) 155-8363", "1-100-099-0000", "000.000.0000", "749 555 8363"]
    got = [r["text"] for r in pseudonyms.with_pseudonyms(documents(spark, numbers), "k").orderBy("doc_id").collect()]
    for old, new in zip(numbers, got):
        assert new != old and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old)
        codes = [[int(part[0]) > 1 for part in re.findall(r"\d{3,}", number)[:2]] for number in (old, new)]
        assert codes[0] == codes[1]
    assert got[0].startswith("+1 ") and got[2].startswith("1-")


def test_addresses_outside_the_host_range_are_hidden(spark):
    addresses = ["233.254.104.120", "0.0.0.0", "0.255.255.255", "224.0.0.0", "255.255.255.255", "1.0.0.0", "223.255.255.255"]
    got = [r["text"] for r in pseudonyms.with_pseudonyms(documents(spark, addresses), "k").orderBy("doc_id").collect()]
    assert len(set(got)) == len(got) and not set(got) & set(addresses)
    for old, new in zip(addresses, got):
        parts = [int(p) for p in new.split(".")]
        assert len(parts) == 4 and max(parts) < 256
        assert (1 <= parts[0] <= 223) == (1 <= int(old.split(".")[0]) <= 223)


def test_what_is_no_personal_data_stays(spark):
    texts = [*ODD_TEXTS, "4329584978766426", "1999-02-30", "1.2.3.4.5", "000-12-3456", "version 10.2", "a@b", "12345678901234567890123"]
    source = documents(spark, texts)
    got = pseudonyms.with_pseudonyms(source, "k")
    assert got.columns == source.columns
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == texts
    assert pseudonyms.with_pseudonyms(source.limit(0), "k").collect() == []


@pytest.mark.parametrize("left, right", [(3, 5), (16, 16), (1, 7), (163, 4)])
def test_feistel_is_a_permutation(spark, left, right):
    mixed = spark.range(left * right).select(pseudonyms.feistel(F.col("id"), left, right, "k", "x").alias("m"))
    assert sorted(r["m"] for r in mixed.collect()) == list(range(left * right))


def test_all_dates_are_permuted(spark):
    days = spark.range(73049).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("d"))
    assert days.select(pseudonyms.date(F.col("d"), "k").alias("m")).distinct().count() == 73049


def test_all_dates_with_the_day_first_are_permuted(spark):
    days = spark.range(73049).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("d")).where("day(d) > 12")
    old = days.select(F.date_format("d", "dd/MM/yyyy").alias("old"))
    new = old.select("old", pseudonyms.date(F.col("old"), "k").alias("new")).collect()
    assert {r["old"] for r in new} == {r["new"] for r in new} and len(new) == 44249
    assert sum(r["old"] == r["new"] for r in new) < 20


def test_dates_with_the_day_first_or_a_time_are_hidden(spark):
    texts = ["born 25/12/1990.", "at 1990-12-25T10:00 sharp", "no 32/12/1990", "no 1990-12-25Ten"]
    got = [r["text"] for r in pseudonyms.with_pseudonyms(documents(spark, texts), "k").orderBy("doc_id").collect()]
    assert re.fullmatch(r"born (1[3-9]|2\d|3[01])/\d\d/\d{4}\.", got[0]) and got[0] != texts[0]
    assert re.fullmatch(r"at \d{4}-\d\d-\d\dT10:00 sharp", got[1]) and got[1] != texts[1]
    assert got[2:] == texts[2:]


def test_addresses_of_any_length_are_hidden(spark):
    long = "x@" + "a." * 5000 + "com"
    texts = [long, "a" * 3000 + "@b.org", f"mail ann@b.com, or root@x.y.com. {'a@' * 3000}"]
    got = [r["text"] for r in pseudonyms.with_pseudonyms(documents(spark, texts), "k").orderBy("doc_id").collect()]
    assert got[0] != long and got[0][3:] == long[3:] and len(got[1]) == len(texts[1])
    assert re.fullmatch(r"mail [a-z]{3}@[a-z]\.com, or [a-z]{4}@[a-z]\.y\.com\. (a@){3000}", got[2])


def test_short_addresses_stay_apart(spark):
    names = [f"{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz" for b in "01234567"] + list("abcdefghijklmnopqrstuvwxyz")
    rows = pseudonyms.with_pseudonyms(documents(spark, [f"{n}@x.org" for n in names] + ["AB7@X.org", "ab7@x.org"]), "k").orderBy("doc_id").collect()
    got = [r["text"] for r in rows]
    assert len(set(got[:-2])) == len(names)
    assert got[-2].lower() == got[-1] and got[-2][:2].isupper()


def test_phone_numbers_of_other_countries_are_hidden(spark):
    numbers = ["+44 20 7946 0958", "+442079460958", "020 7946 0958", "01632 960123", "5551234567", "+49 (0)30 901820"]
    got = [r["text"] for r in pseudonyms.with_pseudonyms(documents(spark, numbers), "k").orderBy("doc_id").collect()]
    for old, new in zip(numbers, got):
        assert new != old and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old)
        assert new.startswith(old[:3] if old[0] == "+" else old[0] if old[0] == "0" else "")


def test_whole_texts_equal_a_rewrite_value_by_value(spark):
    """Every finding in a long text gets the pseudonym that it gets on its own."""
    values = [*FORMATS, "+44 20 7946 0958", "b@c.de", "078-05-1120"]
    alone = [r["text"] for r in pseudonyms.with_pseudonyms(documents(spark, values), "k").orderBy("doc_id").collect()]
    order = [i * 7 % len(values) for i in range(300)]
    text = "".join(f"no {i} é {values[i]} ; " for i in order)
    got = pseudonyms.with_pseudonyms(documents(spark, [text]), "k").first()["text"]
    assert got == "".join(f"no {i} é {alone[i]} ; " for i in order)


def test_key_is_needed_and_drawn_once_for_a_session(spark):
    with pytest.raises(ValueError):
        pseudonyms.with_pseudonyms(documents(spark, ["a"]), "")
    assert pseudonyms.session_key(spark) == pseudonyms.session_key(spark) != ""
