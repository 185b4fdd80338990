"""Tests for format-preserving pseudonymization. All numbers, addresses and keys are synthetic or public samples."""

from __future__ import annotations

import ipaddress
import re
from datetime import datetime, timedelta

import pytest

from millrace.llm import jobs, pseudonyms
from millrace.session import setting
from tests.llm.support import documents
from tests.support import collect_tuples

KEY = "a made-up key"


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


VALID_PII_CASES = [
    ("card", "4111111111111111", passes_luhn),
    ("card", "4111 1111 1111 1111", passes_luhn),
    ("card", "3782-822463-10005", passes_luhn),
    ("iban", "DE89370400440532013000", passes_mod_97),
    ("iban", "GB82 WEST 1234 5698 7654 32", passes_mod_97),
    (
        "ssn",
        "219-09-9999",
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    ),
    ("phone", "+1 (202) 555-0143", lambda value: value.startswith("+1 ")),
    ("phone", "202.555.0143", bool),
    ("phone", "+44 20 7946 0958", lambda value: value.startswith("+44 ")),
    ("ipv4", "203.0.113.45", ipaddress.ip_address),
    ("date", "2024-02-29", lambda value: datetime.strptime(value, "%Y-%m-%d")),
    ("date", "29.02.2024", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    ("date", "02/29/2024", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    (
        "email",
        "Jo.miller42@mail7.example.com",
        lambda value: value.endswith("@mail7.example.com"),
    ),
    (
        "credential",
        f'token = "{"0123abcdef" * 4}"',
        re.compile('token = "[0-9a-f]{40}"').fullmatch,
    ),
    (
        "credential",
        f"API_KEY={'0123ABCDEF' * 4}",
        re.compile("API_KEY=[0-9A-F]{40}").fullmatch,
    ),
]

NON_PII_TEXTS = [
    "4111111111111112 and DE89370400440532013001",
    "666-12-3456, 999.1.1.1, 01.2.3.4 and version 1.2.3.4.5",
    "2023-02-29, 31.04.2020, 13/01/2020 and 1899-12-31",
    "x4111111111111111, 0.4111111111111111 and 41111111111111110000",
    f"commit {'0123abcdef' * 4}, monkey = {'0123abcdef' * 4}, key = 0123abcdef and token = {'f' * 40}",
    "CC BY-NC 4.0, version 3, 100 @ home " + "7" * 5000,
]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def rewrite_texts(spark, texts, key=KEY, rewrite=pseudonyms.pseudonymize):
    rows = collect_tuples(
        rewrite(documents(spark, enumerate(texts)), key),
        "doc_id",
        "text",
        "replaced_kinds",
    )
    return [text for _, text, _ in rows], [kinds for _, _, kinds in rows]


def test_pseudonyms_are_valid_and_preserve_format(spark):
    texts = [f"Née ({value}), again {value}." for _, value, _ in VALID_PII_CASES]
    results, kinds = rewrite_texts(spark, texts)
    assert kinds == [[kind, kind] for kind, _, _ in VALID_PII_CASES]
    for (_, value, is_valid), result in zip(VALID_PII_CASES, results, strict=True):
        pseudonym = result[5 : 5 + len(value)]
        assert result == f"Née ({pseudonym}), again {pseudonym}."
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        )
    assert rewrite_texts(spark, results, rewrite=pseudonyms.restore)[0] == texts
    assert not set(rewrite_texts(spark, texts, "another made-up key")[0]) & set(results)


def test_pseudonyms_are_consistent_across_formats(spark):
    mapping = dict(
        zip(
            (value for _, value, _ in VALID_PII_CASES),
            rewrite_texts(spark, [value for _, value, _ in VALID_PII_CASES])[0],
        )
    )
    assert (
        mapping["4111 1111 1111 1111"].replace(" ", "") == mapping["4111111111111111"]
    )
    assert re.sub(r"\D", "", mapping["+1 (202) 555-0143"]) == "1" + mapping[
        "202.555.0143"
    ].replace(".", "")
    assert (
        mapping[f"API_KEY={'0123ABCDEF' * 4}"][-40:].lower()
        in mapping[f'token = "{"0123abcdef" * 4}"']
    )
    assert mapping["29.02.2024"].split(".")[::-1] == mapping["2024-02-29"].split("-")
    assert rewrite_texts(spark, ["2024-02-29T10:00"])[0] == [
        mapping["2024-02-29"] + "T10:00"
    ]


def test_values_failing_validation_are_unchanged(spark):
    assert rewrite_texts(spark, NON_PII_TEXTS) == (
        NON_PII_TEXTS,
        [[]] * len(NON_PII_TEXTS),
    )


@pytest.mark.parametrize(
    ("count", "value"),
    [
        (73049, "string(date_add(DATE'1900-01-01', int(id)))"),
        (
            10000,
            "concat_ws('.', id div 1000, id div 100 % 10, id div 10 % 10, id % 10)",
        ),
    ],
)
def test_pseudonymization_is_bijective_within_format(spark, count, value):
    values_df = spark.range(count).selectExpr(
        f"{value} AS text", f"{value} AS original"
    )
    pairs = collect_tuples(pseudonyms.pseudonymize(values_df, KEY), "text", "original")
    assert [text for text, _ in pairs] == sorted(original for _, original in pairs)
    assert sum(text == original for text, original in pairs) < 10


def test_job_reads_key_from_session_conf_and_avoids_shuffles_and_python_udfs(
    spark, tmp_path, capsys
):
    documents(spark, [(0, "4111111111111111")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with setting(spark, jobs.PSEUDONYM_SECRET_CONF, KEY):
        custom_key_df = jobs.pseudonymize_documents(spark, str(tmp_path))
    first_text, second_text = (
        jobs.pseudonymize_documents(spark, str(tmp_path)).first().text for _ in range(2)
    )
    assert (
        first_text
        == second_text
        != custom_key_df.first().text
        == rewrite_texts(spark, ["4111111111111111"])[0][0]
    )
    custom_key_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


# Maps each str.format date template to the strptime pattern that parses it.
DATE_FORMATS = {
    "{0:%Y-%m-%d}": "%Y-%m-%d",
    "{0.day}.{0.month}.{0.year}": "%d.%m.%Y",
    "{0.month}/{0.day}/{0.year}": "%m/%d/%Y",
    "{0.day} {0:%B %Y}": "%d %B %Y",
    "{0:%B} {0.day}, {0.year}": "%B %d, %Y",
    "{0.day} {0:%b %Y}": "%d %b %Y",
    "{0:%b} {0.day}, {0.year}": "%b %d, %Y",
}


def extract_dates(text):
    values = re.sub("([A-Z][a-z]{2})[a-z]+", r"\1", text).split("; ")
    formats = (fmt.replace("%B", "%b") for fmt in DATE_FORMATS.values())
    return {
        datetime.strptime(value, fmt)
        for value, fmt in zip(values, formats, strict=True)
    }


def test_date_has_same_pseudonym_in_all_formats(spark):
    def render_all_formats(date):
        return "; ".join(fmt.format(date) for fmt in DATE_FORMATS)

    dates = [
        datetime(1900, 1, 1) + timedelta(offset)
        for offset in (*range(0, 73049, 997), 73048)
    ]
    pseudonymized_df = pseudonyms.pseudonymize(
        documents(spark, enumerate(map(render_all_formats, dates))), KEY
    )
    texts = dict(collect_tuples(pseudonymized_df, "doc_id", "text"))
    restored = dict(
        collect_tuples(
            pseudonyms.restore(documents(spark, texts.items()), KEY), "doc_id", "text"
        )
    )
    for doc_id, date in enumerate(dates):
        (pseudonym,) = extract_dates(texts[doc_id])
        assert pseudonym != date
        assert extract_dates(restored[doc_id]) == {date}
        if date.month < 10 and date.month != 5:
            assert texts[doc_id] == render_all_formats(pseudonym)


def test_invalid_and_partial_textual_dates_are_unchanged(spark):
    text = "30 February 2024, Apr 31, 2020, 0 May 2001, March 2024, 5 Marches 2024, 5 March 20245 and 1.2.3.2024"
    pseudonymized_df = pseudonyms.pseudonymize(documents(spark, [(1, text)]), KEY)
    assert collect_tuples(pseudonymized_df, "text", "n_replaced") == [(text, 0)]
