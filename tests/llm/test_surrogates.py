"""Tests for replacing PII with surrogate values. All names, numbers and credentials here are synthetic."""

import re
import unicodedata
from ipaddress import IPv6Address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundflow.llm import queries
from fundflow.llm.documents import read_documents
from fundflow.llm.entities import GIVEN_NAMES, find_mentions
from fundflow.llm.lookalikes import format_surrogate, generate_surrogate
from fundflow.llm.surrogates import replace_personal_data
from tests.llm.support import make_corpus, make_edge_case_rows, with_clashing_columns
from tests.support import collect_rows, collect_sorted_rows

KEY = b"made up for the tests"

SAMPLES = {
    "Write to Jo.Doe+x@mail7.example.com.": ("email", "jo.doe+x@mail7.example.com"),
    "call +1 (799) 555-3729 now": ("phone", "7995553729"),
    "or (799) 555-3729": ("phone", "7995553729"),
    "or 799.555.3729": ("phone", "7995553729"),
    "tel. +49 30 1234567": ("phone", "301234567"),
    "card 4111 1111 1111 1111,": ("card", "4111111111111111"),
    "IBAN DE89 3704 0044 0532 0130 00": ("iban", "DE89370400440532013000"),
    "number 078-05-1120": ("ssn", "078051120"),
    "first line\nfrom 192.0.2.17.": ("ip", "192.0.2.17"),
    'API_TOKEN = "4c14c50dfeb44726"': ("secret", "4c14c50dfeb44726"),
}


def pseudonymize_texts(spark, texts, key=KEY):
    return [
        text
        for _, text in collect_sorted_rows(
            replace_personal_data(make_corpus(spark, enumerate(texts)), key),
            "doc_id",
            "text",
        )
    ]


def shape(text):
    return [
        (unicodedata.category(c), unicodedata.name(c).split()[0]) if c.isalnum() else c
        for c in text
    ]


@pytest.mark.parametrize("text", SAMPLES)
def test_surrogate_is_a_different_valid_value_in_same_format(text):
    [(start, end, kind, value)] = find_mentions(text)
    assert (kind, value) == SAMPLES[text]
    rewritten = (
        text[:start]
        + format_surrogate(text[start:end], kind, generate_surrogate(KEY, kind, value))
        + text[end:]
    )
    [new_mention] = find_mentions(rewritten)
    assert new_mention[:3] == (start, end, kind) and new_mention.value != value
    assert shape(rewritten) == shape(text) or re.fullmatch(
        "[0-9a-f]+", new_mention.value
    )
    assert generate_surrogate(b"another key", kind, value) != new_mention.value


@pytest.mark.parametrize(
    "text",
    [
        "order 4111111111111112",
        "version 1.2.3.4.5 or 2.0.",
        "at 300.1.1.1",
        "on 2025-01-29",
        "Maria sings",
        "a@b",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert find_mentions(text) == []


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*SAMPLES, "Mr. ", "Anna ", " ", "\n", "@x.org", "token=1234567"]
        )
        | st.text()
    )
)
def test_every_mention_gets_a_surrogate_on_first_attempt_and_retry(parts):
    text = "".join(parts)
    for start, end, kind, value in find_mentions(text):
        assert all(
            format_surrogate(
                text[start:end], kind, generate_surrogate(KEY, kind, value, attempt)
            )
            for attempt in (0, 9)
        )


def test_known_names_map_one_to_one_within_gender_and_script():
    for names in [names for scripts in GIVEN_NAMES.values() for names in scripts]:
        surrogates = [generate_surrogate(KEY, "person", name) for name in names]
        assert sorted(surrogates) == sorted(names) and all(
            new != old for new, old in zip(surrogates, names)
        )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = ["Maria Lopez met Mr. Okafor. Then Lopez's son called Maria.", "Ms. Lopez"]
    texts += ["Анна Смирнова", "Mrs. Zorvia Kel"]
    passage, titled_name, russian_name, unknown_name = results = pseudonymize_texts(
        spark, texts
    )
    given_name, surname, other_surname = re.fullmatch(
        r"(\w+) (\w+) met Mr\. (\w+)\. Then \2's son called \1\.", passage
    ).groups()
    assert (
        given_name in GIVEN_NAMES["female"][0]
        and titled_name == f"Ms. {surname}"
        and other_surname != surname
    )
    assert russian_name.split()[0] in GIVEN_NAMES["female"][1] and re.fullmatch(
        "[А-Я][а-я]{4}ова", russian_name.split()[1]
    )
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]{4}a [A-Z][a-z]{2}", unknown_name)
    assert not re.search(
        r"Maria\b|Lopez|Okafor|Анна|Смирнова|Zorvia|Kel", " ".join(results)
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Jane Q. Public", [("female", "Jane"), ("surname", "Public")]),
        ("Mr. J.R. Smith", [("surname", "Smith")]),
        ("Maria de la Cruz", [("female", "Maria"), ("surname", "Cruz")]),
        ("Herr von der Heide", [("surname", "Heide")]),
        ("Omar al-Farsi", [("male", "Omar"), ("surname", "Farsi")]),
        ("Dr.\xa0Émile Đorđević", [("person", "Émile"), ("surname", "Đorđević")]),
        ("JANE O'SHEA'S WILL", [("female", "Jane"), ("surname", "O'Shea")]),
        ("MS WORD and an MR SCAN", []),
        ("Ask Maria. Then leave", []),
        ("at 2025:10:30 take rows[2000::2] or 2001::db8::1", []),
    ],
)
def test_detects_mention_boundaries(text, expected):
    assert [
        (mention.kind, mention.value) for mention in find_mentions(text)
    ] == expected


def test_uppercase_name_gets_uppercase_surrogate(spark):
    mixed_case, uppercase, signature = pseudonymize_texts(
        spark, ["Jane McBride", "JANE MCBRIDE", "Ms. J. McBride, signed MCBRIDE"]
    )
    surname = re.fullmatch("[A-Z][a-zí]+ ([A-Z][a-z][A-Z][a-z]{4})", mixed_case)[1]
    assert (uppercase, signature) == (
        mixed_case.upper(),
        f"Ms. J. {surname}, signed {surname.upper()}",
    )
    assert surname != "McBride"


def test_ipv6_address_gets_same_surrogate_across_notations(spark):
    original = IPv6Address("2001:db8::8a2e:370")
    compressed, exploded, with_port = pseudonymize_texts(
        spark, [str(original), original.exploded.upper(), f"[{original}]:443"]
    )
    assert re.fullmatch(r"2001:\w{3}::\w{4}:\w{3}", compressed) and compressed != str(
        original
    )
    assert (exploded, with_port) == (
        IPv6Address(compressed).exploded.upper(),
        f"[{compressed}]:443",
    )


def test_ipv6_surrogates_stay_unique_when_format_space_is_exhausted(spark):
    addresses = [
        f"fd00::{high:x}:{low:x}" for high in range(1, 16) for low in range(1, 16)
    ]
    surrogates = set(map(IPv6Address, pseudonymize_texts(spark, addresses)))
    assert len(surrogates - set(map(IPv6Address, addresses))) == len(addresses)


def test_phone_number_gets_same_surrogate_across_formats(spark):
    international, national = pseudonymize_texts(
        spark, ["+1 (799) 555-3729", "799-555-3729"]
    )
    assert (
        international
        == "+1 ({}) {}-{}".format(*national.split("-"))
        != "+1 (799) 555-3729"
    )


def test_collisions_resolve_to_unique_surrogates_disjoint_from_originals(spark):
    addresses = [".".join(f"{number:04}") for number in range(1111, 3111)]
    *surrogates, combined_text = pseudonymize_texts(
        spark, [*addresses, " ".join(addresses)]
    )
    assert len({generate_surrogate(KEY, "ip", address) for address in addresses}) < len(
        addresses
    )
    assert len(set(surrogates) - set(addresses)) == len(addresses)
    assert combined_text == " ".join(surrogates)


def test_edge_case_rows_without_pii_are_unchanged(spark):
    docs = with_clashing_columns(make_corpus(spark, make_edge_case_rows()))
    result = replace_personal_data(docs, KEY)
    assert result.columns == [*docs.columns, "n_replaced"]
    assert collect_sorted_rows(result) == [
        (*row, 0) for row in collect_sorted_rows(docs)
    ]
    assert collect_rows(replace_personal_data(make_corpus(spark), KEY)) == []


def test_duplicate_rows_and_null_ids_get_same_text_and_correct_n_chars(spark):
    text = "x" * 200_000 + " Ana Li 192.0.2.1"
    result = collect_rows(
        replace_personal_data(
            make_corpus(spark, [(1, text), (1, text), (None, text)]), KEY
        ).drop("doc_id")
    )
    [(new_text, _, _, n_chars, n_replaced)] = set(result)
    assert (len(result), n_chars, n_replaced) == (3, len(new_text), 3)


def test_replaces_all_addresses_phones_and_tokens_in_sample_corpus(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\(\d{3}\) 555-\d{4}|(?<=token = \")\w+"
    )
    before = dict(
        collect_rows(read_documents(spark, str(sample_dir)), "doc_id", "text")
    )
    after = dict(
        collect_rows(
            queries.pseudonymized_documents(spark, str(sample_dir)), "doc_id", "text"
        )
    )
    input_matches, output_matches = (
        set(pii_pattern.findall("\n".join(texts.values()))) for texts in (before, after)
    )
    assert len(input_matches) > 20 and input_matches.isdisjoint(output_matches)
    assert all(
        after[doc_id] == text
        for doc_id, text in before.items()
        if not re.search("[0-9@]", text)
    )
