"""Pseudonyms keep their format, link equal values and can be undone. All personal data here is made up."""

from __future__ import annotations

import re

import pytest

from orderlens.llm.jobs import pseudonymised_documents
from orderlens.llm.pseudonyms import Pseudonyms, pseudonymise

VALUES = [
    "jane.doe7@mail.example.com", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "10.0.255.1", "4111111111111111",
    "4111-1111-1111-1111", "3782 822463 10005", "123-45-6789", "(262) 555-3752", "+1 (262) 555-3752", "262-555-3752", "+44 20 7946 0958",
    "2001-02-28", "28.02.2001", "3/4/1999", "12/25/2020", "2/29/2000",
]


@pytest.mark.parametrize("value", VALUES)
def test_format_and_way_back(value):
    pseudonyms = Pseudonyms("key")
    text = f"Call {value}, or {value} now."
    new, n = pseudonyms.replace(text)
    assert n == 2 and value not in new
    first, second = re.fullmatch(r"Call (.+), or (.+) now\.", new).groups()
    assert first == second
    shape = lambda s: re.sub(r"\d+" if "." in value and value.count(".") == 3 or value[1] == "/" or value[2] == "/" else r"\d", "9", re.sub(r"\B[A-Za-z]|(?<= )[A-Z]" if value.startswith("GB") else r"[a-z]", "a", s.split("@")[0]))
    assert shape(first) == shape(value)
    assert days(pseudonyms.restore(new)) == days(text)
    assert Pseudonyms("other").replace(text)[0] != new


def days(text: str) -> str:
    """The text with its dates in one spelling, as a restored date is the same day but may be written differently."""

    def plain(found: re.Match) -> str:
        a, b, c = map(int, re.split(r"\D", found[0]))
        return str((a, b, c) if a > 31 else (c, b, a) if b <= 12 else (c, a, b))

    return re.sub(r"(?<![\d/.-])(?:\d{4}([/.-])\d\d?\1\d\d?|\d\d?([/.-])\d\d?\2\d{4})(?![\d/-])", plain, text)


@pytest.mark.parametrize("day", range(1, 29))
def test_a_day_has_one_pseudonym_in_all_spellings(day):
    spellings = [f"2001-02-{day:02d}", f"2001/2/{day}", f"{day:02d}.02.2001", f"{day}.2.2001", f"{day}/2/2001", *([f"2/{day}/2001", f"02/{day}/2001"] if day > 12 else [])]
    new = [Pseudonyms("key").replace(text)[0] for text in spellings]
    assert len(set(map(days, new))) == 1 and days(new[0]) != days(spellings[0])
    assert {days(Pseudonyms("key").restore(text)) for text in new} == {days(spellings[0])}


@pytest.mark.parametrize("value", ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00"])
@pytest.mark.parametrize("after", [" BIC GIBAATWW", " EUR 500", " A", " 2001-02-28"])
def test_account_number_before_a_capital_word(value, after):
    pseudonyms = Pseudonyms("key")
    new, n = pseudonyms.replace(value + after)
    assert n == 1 + ("-" in after) and value not in new and new[:2] == value[:2]
    assert "-" in after or new.endswith(after)
    assert pseudonyms.restore(new) == value + after


def test_equal_values_are_linked_across_formats():
    replace = lambda text: re.sub(r"\D", "", Pseudonyms("key").replace(text)[0])
    assert replace("4111111111111111") == replace("4111 1111 1111 1111")
    assert replace("+1 (262) 555-3752")[1:] == replace("262-555-3752")
    assert replace("2001-02-28") == "".join(re.search(r"(\d\d)\.(\d\d)\.(\d{4})", Pseudonyms("key").replace("28.02.2001")[0]).group(3, 2, 1))


def test_no_value_is_shared():
    pseudonyms = Pseudonyms("key")
    assert sorted(pseudonyms._permuted("x", i, 1000, 1) for i in range(1000)) == list(range(1000))


@pytest.mark.parametrize("text", ["4111111111111112", "300.1.1.1", "000-12-3456", "2001-02-30", "version 1.2.3", "in 1999, 12 of 345", "GB00WEST12345698765432"])
def test_invalid_values_stay(text):
    assert Pseudonyms("key").replace(text) == (text, 0)


def test_table(spark):
    docs = [(1, None, "a"), (1, "", None), (None, "x " * 50_000 + VALUES[0], "b"), (2, "nothing", "c"), (2, "nothing", "c")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_replaced string")
    rows = pseudonymise(frame, "key").collect()
    assert sorted(r.n_replaced for r in rows) == [0, 0, 0, 0, 1]
    assert [r.text for r in rows if r.doc_id == 1] == [None, ""]
    assert pseudonymise(frame.limit(0), "key").count() == 0


def test_no_key(spark):
    with pytest.raises(ValueError, match="secret key"):
        pseudonymised_documents(spark, "anywhere")
