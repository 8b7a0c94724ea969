"""Pseudonyms keep their format, pass its check and are one to one."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from shelfscan.llm.pii import DAY_MODULI, feistel, permute_digits, pseudonymise


def replaced(spark, texts, key="test key"):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in pseudonymise(df, key).orderBy("doc_id").collect()]


def luhn(text: str) -> bool:
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_values_are_linked_across_texts_and_formats(spark):
    # Made-up personal data: a test card number, a fictional phone number and so on.
    a, b, c, d = replaced(spark, [
        "pay 4111111111111111 now", "(4111 1111 1111 1111)", "4111-1111-1111-1111", "4111111111111111 5500005555555559"])
    card = a.split()[1]
    assert card != "4111111111111111" and luhn(card) and len(card) == 16
    assert re.sub(r"\D", "", b) == re.sub(r"\D", "", c) == d.split()[0] == card
    assert re.fullmatch(r"\(\d{4} \d{4} \d{4} \d{4}\)", b) and d.split()[1] != card


def test_formats_stay_valid(spark):
    # Made-up personal data.
    phone, social, address, iso, german, mail = replaced(spark, [
        "+1 (017) 555-7713", "123-45-6789", "97.51.17.173", "1980-02-29", "29.02.1980", "Ann.Lee@mail.example.com."])
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone) and phone != "+1 (017) 555-7713"
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", social) and social != "123-45-6789"
    assert all(int(p) < 256 for p in address.split(".")) and address != "97.51.17.173"
    assert dt.date.fromisoformat(iso) == dt.datetime.strptime(german, "%d.%m.%Y").date()
    assert re.fullmatch(r"user-[0-9a-f]{16}@mail\.example\.com\.", mail)


def test_values_beside_other_numbers_are_replaced(spark):
    # Made-up personal data.
    phone, other, social = "555-123-4567", "555-987-6543", "123-45-6789"
    p, o, s, d, e, g, h = replaced(spark, [phone, other, social, "2020-01-01", "2020-02-01", "01.02.1980", "03.02.1990"])
    assert len({phone, other, p, o}) == 4
    assert replaced(spark, [
        f"{phone} {other}", f"{phone}-{other}", f"1-{phone}", f"Suite 12 {phone}", "1.555.123.4567", "1(555)123-4567",
        f"{social}-{social}", "2020-01-01/2020-02-01", "01.02.1980-03.02.1990",
    ]) == [f"{p} {o}", f"{p}-{o}", f"1-{p}", f"Suite 12 {p}", "1." + p.replace("-", "."), f"1({p[:3]}){p[4:]}",
           f"{s}-{s}", f"{d}/{e}", f"{g}-{h}"]


def test_international_phone_numbers_are_replaced(spark):
    # Made-up personal data, some of it from number ranges kept for fiction.
    us, local, grouped, british, plain, trunk, german, french = replaced(spark, [
        "+14155552671", "415-555-2671", "+1 (415) 555-2671", "+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958",
        "+49 30 12345678", "+33 1 99 00 12 34"])
    own = re.sub(r"\D", "", local)
    assert own != "4155552671" and us == f"+1{own}" and grouped == f"+1 ({own[:3]}) {own[3:6]}-{own[6:]}"
    assert re.fullmatch(r"\+44 \d\d \d{4} \d{4}", british) and british != "+44 20 7946 0958"
    assert plain == british.replace(" ", "") and trunk == british.replace("+44 ", "+44 (0)")
    assert re.fullmatch(r"\+49 \d\d \d{8}", german) and german != "+49 30 12345678"
    assert re.fullmatch(r"\+33 \d \d\d \d\d \d\d \d\d", french) and french != "+33 1 99 00 12 34"


def test_international_phone_numbers_end_before_other_values(spark):
    # Made-up personal data.
    values = ["+14155552671", "+49 30 12345678", "555-123-4567", "1980-02-29", "4111 1111 1111 1111", "123-45-6789"]
    new = replaced(spark, values)
    lists = [f"{a} {b}" for a in values[:2] for b in values]
    assert replaced(spark, lists) == [f"{a} {b}" for a in new[:2] for b in new]
    assert replaced(spark, ["+14155552671 12 people", "+1234567", "+12 1980-02-29"]) == [
        f"{new[0]} 12 people", "+1234567", f"+12 {new[3]}"]


def test_decimal_fractions_are_no_phone_numbers(spark):
    texts = ["40.712776 2020", "3.141 592 6535"]
    assert replaced(spark, texts) == texts


def test_other_texts_stay_as_they_are(spark):
    # The last ones fail their check: a wrong check digit, no such day, no such address.
    texts = [None, "", "plain", "version 1.2.3", "4111111111111112", "1980-02-30", "300.1.1.1", "12 34 56", "a@b"]
    assert replaced(spark, texts) == texts


def test_another_key_gives_other_pseudonyms(spark):
    assert replaced(spark, ["97.51.17.173"], "a") != replaced(spark, ["97.51.17.173"], "b")


def test_permutations_are_one_to_one(spark):
    digits = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert digits.select(permute_digits(F.col("d"), F.lit("k")).alias("p")).where(
        "p rlike '^[0-9]{3}$'").distinct().count() == 1000
    left, right = DAY_MODULI
    days = spark.range(left * right).select(feistel(
        F.floor(F.col("id") / right), F.col("id") % right, DAY_MODULI, F.lit("k")).alias("p"))
    assert days.where(f"p.l < {left} AND p.r < {right}").distinct().count() == left * right


def test_very_long_texts_repeated_rows_and_other_columns(spark):
    long = "x" * 300_000 + " 1980-02-29 " + "7" * 300_000
    df = spark.createDataFrame([(1, long, 5, "a"), (1, long, 5, "a")], "doc_id long, text string, n_chars long, found string")
    rows = pseudonymise(df, "k").collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert rows[0]["n_chars"] == len(long) and rows[0]["found"] == "a" and "1980-02-29" not in rows[0]["text"]
    assert pseudonymise(df.limit(0), "k").count() == 0


def test_dates_in_any_order_of_parts_are_replaced(spark):
    # Made-up birthdays: the same day in several forms, then days that only exist month first.
    same = replaced(spark, ["1980-02-29", "1980/02/29", "29/02/1980", "29/2/1980", "1980-2-29", "29.2.1980", "02/29/1980"])
    days = [dt.datetime.strptime(t, f).date() for t, f in zip(
        same, ["%Y-%m-%d", "%Y/%m/%d", "%d/%m/%Y", "%d/%m/%Y", "%Y-%m-%d", "%d.%m.%Y"])]
    assert len(set(days)) == 1 and days[0] != dt.date(1980, 2, 29)
    month_first = [f"{m:02}/{d}/{y}" for m in (1, 12) for d in range(13, 32) for y in (1980, 1999)]
    found = replaced(spark, [*month_first, "1/31/1980", "13/13/1980", "02/30/1980"])
    assert found[-2:] == ["13/13/1980", "02/30/1980"] and same[-1] != "02/29/1980"
    new = [dt.datetime.strptime(t, "%m/%d/%Y") for t in found[:-2]]
    assert all(d.day > 12 for d in new) and len(set(new)) == len(month_first)
    assert new[-1] == new[month_first.index("01/31/1980")] and not set(found[:-2]) & set(month_first)


def test_card_numbers_beside_another_group_are_replaced(spark):
    # A test card number.
    card = "4111 1111 1111 1111"
    plain, after, before, neither = replaced(spark, [card, f"2020 {card}", f"{card} 2020", f"2020 {card[:-1]}2"])
    assert plain != card and after == f"2020 {plain}" and before == f"{plain} 2020"
    assert neither == f"2020 {card[:-1]}2"
