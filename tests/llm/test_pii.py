"""Tests for PII pseudonymisation. All names, numbers, addresses and keys are synthetic."""

import ipaddress
import re

import pytest

from emberline.llm import pii, queries
from emberline.llm.pii_entities import GIVEN_NAMES
from tests.billing import values
from tests.llm import corpus

PII_SAMPLES = {
    "Jo.Doe7@mail.example.org": "email",
    "grüße.12@example.com": "email",
    "203.0.113.25": "ipv4",
    "2001:db8::8a2e:370": "ipv6",
    "DE89 3704 0044 0532 0130 00": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "123-45-6789": "ssn",
    "(262) 555-0152": "phone",
    "262-555-0152": "phone",
    "+44 20 7946 0958": "phone",
    "0123456789abcdef0123456789abcdef01234567": "secret",
}
PII_FREE_TEXT = "Version 1.2.3.4.5 of 2024-01-31 cost 1,250.00 at 10:30:15. The Public Licence. Mary."


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def rewrite_texts(spark, texts, key="test key"):
    result_df = pii.pseudonymise(
        corpus.create_documents_df(spark, enumerate(texts)), key
    )
    return [text for _, text in values(result_df, "doc_id", "text")]


@pytest.fixture(scope="module")
def surrogates(spark):
    (row,) = pii.pseudonymise(
        corpus.create_documents_df(spark, [(1, " | ".join(PII_SAMPLES))]), "k"
    ).collect()
    assert [replacement.kind for replacement in row.replacements] == list(
        PII_SAMPLES.values()
    )
    return dict(zip(PII_SAMPLES, row.text.split(" | "), strict=True))


def test_replacement_preserves_format_for_every_pii_type(surrogates):
    for mention, surrogate in surrogates.items():
        assert surrogate != mention and shape(surrogate) == shape(mention)
    assert surrogates["+44 20 7946 0958"].startswith("+44")
    assert surrogates["Jo.Doe7@mail.example.org"].endswith(".org")


def test_surrogates_are_valid_values(surrogates):
    digits = list(map(int, reversed(surrogates["4111111111111111"])))
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0
    iban = surrogates["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(surrogates["203.0.113.25"]).version == 4
    assert ipaddress.ip_address(surrogates["2001:db8::8a2e:370"]).version == 6


def test_same_value_gets_same_surrogate_regardless_of_formatting(surrogates):
    digits = {
        mention: re.sub(r"\D", "", surrogate)
        for mention, surrogate in surrogates.items()
    }
    assert digits["4111 1111 1111 1111"] == digits["4111111111111111"]
    assert digits["(262) 555-0152"] == digits["262-555-0152"]


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Smith met John Smith so Mary told SMITH",
        "Mrs. Smith",
        "Ольга Петрова",
        "Νίκος Ζήσης",
    ]
    sentence, titled, russian, greek = map(str.split, rewrite_texts(spark, texts))
    female_name = sentence[0]
    surname = sentence[1]
    male_name = sentence[3]
    assert sentence == [
        female_name,
        surname,
        "met",
        male_name,
        surname,
        "so",
        female_name,
        "told",
        surname.upper(),
    ]
    assert titled == ["Mrs.", surname] and not {female_name, surname, male_name} & {
        "Mary",
        "Smith",
        "John",
    }
    assert female_name in GIVEN_NAMES["latin", "female"].split()
    assert male_name in GIVEN_NAMES["latin", "male"].split()
    assert russian[0] in GIVEN_NAMES["cyrillic", "female"].split()
    assert re.fullmatch("[А-Я][а-я]{3}ова", russian[1]) and russian[1] != "Петрова"
    assert greek[0] in GIVEN_NAMES["greek", "male"].split() and greek[1].endswith("ης")


def test_preserves_titles_and_replaces_names_in_unsupported_scripts(spark):
    only_titles, multiple_titles, armenian = rewrite_texts(
        spark, ["Frau Dr.", "Herr Dr. Müller", "Dr Արամյան"]
    )
    assert only_titles == "Frau Dr."
    assert re.fullmatch(r"Herr Dr\. [A-Z][a-z]{5}", multiple_titles)
    assert re.fullmatch("Dr [A-Z][a-z]{6}", armenian)


def test_surrogates_are_deterministic_per_key(spark):
    texts = ["ann@example.org", "ANN@EXAMPLE.ORG", "bob@example.org"]
    baseline = rewrite_texts(spark, texts)
    assert (
        baseline[1] == baseline[0].upper()
        and baseline[2].split("@")[1] == baseline[0].split("@")[1]
    )
    assert (
        rewrite_texts(spark, texts[:1])
        == baseline[:1]
        != rewrite_texts(spark, texts[:1], "another key")
    )


def test_resolves_collisions_in_small_surrogate_space(spark):
    addresses = [".".join(f"{n:04}") for n in range(0, 10_000, 12)]
    (text,) = rewrite_texts(spark, [" ".join(addresses * 2)])
    first = text.split()[: len(addresses)]
    second = text.split()[len(addresses) :]
    assert first == second and len(set(first) - set(addresses)) == len(addresses)


def test_exhausted_surrogate_space_falls_back_to_longer_values(spark):
    names = [("surname", c + v) for c in "bcdfghklmnprstvz" for v in "aeiou"]
    entities_df = corpus.create_df(spark, "kind string, value string", names)
    assigned = values(pii.assign_surrogates(entities_df, "k"), "surrogate")
    assert len(set(assigned)) == len(names) and all(
        len(name) > 2 for (name,) in assigned
    )


def test_empty_input_returns_no_rows(spark):
    assert rewrite_texts(spark, []) == []


def test_query_replaces_all_original_values_without_python_udfs(spark, sample):
    result_df = queries.pseudonymised_texts(spark, sample)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
    pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\d{3}-\d{4}|\d+(?:\.\d+){3}|[0-9a-f]{40}", re.I
    )
    before, after = (
        [mention for (text,) in values(df, "text") for mention in pattern.findall(text)]
        for df in (queries.read_table(spark, sample, "documents"), result_df)
    )
    assert len(before) == len(after) > 0 and not set(before) & set(after)
