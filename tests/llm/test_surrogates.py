"""Surrogates keep shape, equality and difference of invented personal data."""

import re

from tessera.llm.surrogates import replace_personal_data


def test_surrogates_are_consistent_and_distinct(spark):
    # All addresses and numbers are made up for the test.
    texts = ["Ask Ann.Lee@mail.example or +34 600 123 456.", "+34 600 123 456", "+34 600 123 457", "host 10.0.0.255 up", "12 cats", "", None]
    out = [r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").orderBy("id").collect()]
    assert re.fullmatch(r"Ask [A-Z][a-z]{2}\.[A-Z][a-z]{2}@[a-z]{4}\.example or \+3\d \d{3} \d{3} \d{3}\.", out[0])
    assert "Ann" not in out[0] and out[1] in out[0] and out[1] != out[2]
    assert re.fullmatch(r"host (\d+\.){3}\d+ up", out[3]) and max(map(int, re.findall(r"\d+", out[3]))) < 256
    assert out[4:] == texts[4:]


def check_sum(number):
    digits = [int(d) for d in reversed(number) if d.isdigit()]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10


def test_names_and_cards_keep_their_type(spark):
    # All people and numbers are made up for the test.
    texts = ["Mrs. Anna Schmidt met Herr Otto Weiß. Later Anna and Schmidt left; Annabel stayed.", "4111 1111 1111 1111 4111 1111 1111 1112",
             "On 2024-01-15 12:30 and 15.01.2024, 1,234,567 words", "Госпожа Иванова", "token 24be64439e3e49cf46b2d7c90f3602a3d0b907ff"]
    out = [r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").orderBy("id").collect()]
    first, last, again, family = re.fullmatch(r"Mrs\. (\w+) (\w+) met Herr \w+ \w+ß\. Later (\w+) and (\w+) left; Annabel stayed\.", out[0]).groups()
    assert (first, last) == (again, family) and first != "Anna" and first.endswith("a") and last != "Schmidt"
    cards = re.fullmatch(r"((?:\d{4} ?){4}) ((?:\d{4} ?){4})", out[1]).groups()
    assert [check_sum(c) for c in cards] == [0, 1] and cards[0][:-1] == cards[1][:-1] and "4111 1111" not in out[1]
    assert out[2] == texts[2] and out[4] == texts[4]
    assert re.fullmatch(r"Госпожа [А-Я][а-я]{5}а", out[3]) and out[3] != texts[3]


def test_many_numbers_of_one_shape_stay_distinct(spark):
    numbers = spark.range(3000).selectExpr("concat('4000 0000 0000 ', lpad(id, 4, '0')) text")
    assert replace_personal_data(numbers, "k").distinct().count() == 3000


def test_entities_side_by_side_are_replaced_one_by_one(spark):
    # All addresses and numbers are made up for the test.
    phone, address, mail, card = "+1 (843) 555-7672", "170.106.47.218", "7up@mail.example.com", "4756 5553 2054 4449"
    texts = [phone, address, mail, card, f"{phone} {address}", f"{address} {phone}", f"{phone} {mail}", f"{card} {address}", f"{phone} {card}", f"{phone} 12 cats",
             f"12 {address}"]
    out = [r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").orderBy("id").collect()]
    new = dict(zip(texts[:4], out, strict=False))
    assert all(a != b for a, b in new.items())
    assert out[4:] == [f"{new[phone]} {new[address]}", f"{new[address]} {new[phone]}", f"{new[phone]} {new[mail]}", f"{new[card]} {new[address]}",
                       f"{new[phone]} {new[card]}", f"{new[phone]} 12 cats", f"12 {new[address]}"]


def test_numbers_that_begin_like_dates_are_replaced(spark):
    # All numbers are made up for the test.
    numbers = ["0664 12 34 567", "2012 12 12 567", "12 12 2012 567", "1664-13-34-567"]
    dates = ["2024-01-15", "2024 01 15 12:30", "15.01.2024 12:30", "1/31/2024", "31/1/2024 3 cats"]
    out = [r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(numbers + dates)), "id int, text string"), "k").orderBy("id").collect()]
    assert all(a != b for a, b in zip(out, numbers, strict=False)) and out[len(numbers):] == dates


def test_names_are_found_by_titles_cues_and_given_names(spark):
    # All people are made up for the test.
    texts = ["Ask Prof. Dr. Zorn or Dr Quill.", "Hello, my name is Zelda Quill.", "Ich heiße Zorn.", "Yesterday Anna Maria Zorn wrote; Zorn left.", "меня зовут Зоря",
             "Herr Dr. Zorn", "Then Peter came.", "The Old Town was quiet."]
    out = [r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").orderBy("id").collect()]
    assert not re.search("Zorn|Quill|Zelda|Anna|Maria|Peter|Зоря", " ".join(out))
    assert out[0].startswith("Ask Prof. Dr. ") and out[1].startswith("Hello, my name is ") and out[3].startswith("Yesterday ") and out[5].startswith("Herr Dr. ")
    assert out[7] == texts[7]


def test_numbers_and_places_that_name_nobody_stay(spark):
    texts = ["pi is 3.14159265358979", "1000000000 bytes", "years 1990 1991 1992 1993", "The Christian Church in San Diego", "ratio 0,1234567890123", "123456789012 tokens",
             "at 12:30:45 and 1:2", "std::vector a::b"]
    out = [r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").orderBy("id").collect()]
    assert out == texts


def test_long_internet_addresses_are_replaced(spark):
    # All addresses are made up for the test.
    texts = ["from 2001:db8:85a3::8a2e:370:7334 came", "2001:0DB8:0000:0000:0000:0000:0000:0001", "from 2001:db8:85a3::8a2e:370:7335 came"]
    out = [r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").orderBy("id").collect()]
    assert all(re.sub("[0-9a-fA-F]", "x", a) == re.sub("[0-9a-fA-F]", "x", b) for a, b in zip(out, texts))
    assert len(set(out)) == 3 and all(a.split(":")[1] != b.split(":")[1] for a, b in zip(out, texts))
