"""Tests for replacing PII with surrogates. All names, addresses, numbers and keys here are synthetic."""

import ipaddress
import re

import pytest

from mailtremor.llm import names, queries
from mailtremor.llm.surrogates import assign_surrogates, pseudonymize_pii
from mailtremor.sources.scratch import materialize_and_measure
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)

# Each case is (input text, PII kind, regex that the pseudonymized text must match).
PII_CASES = [
    (
        "mail Jo.Bell7@corp.example.com!",
        "email",
        r"mail [A-Z][a-z]\.[A-Z][a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com!",
    ),
    ("иван@почта.рф", "email", "[а-я]{4}@[а-я]{5}.рф"),
    ("call +1 (743) 555-3824.", "phone", r"call \+1 \(\d{3}\) \d{3}-\d{4}\."),
    ("+44 20 7946 0958", "phone", r"\+44 \d\d \d{4} \d{4}"),
    ("+٢٠ ١٠٠ ١٢٣ ٤٥٦٧", "phone", r"\+٢٠ [٠-٩]{3} [٠-٩]{3} [٠-٩]{4}"),
    ("01 99 00 12 34", "phone", r"0[2-9]( \d\d){4}"),
    ("030/23125000", "phone", r"0[2-9]\d/\d{8}"),
    ("4111 1111 1111 1111", "card", r"4\d{3}( \d{4}){3}"),
    ("9807915762804490$$$", "card", r"9\d{15}\$\$\$"),
    ("DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    (
        "FR14 2004 1010 0505 0001 3M02 606 PAID",
        "iban",
        r"FR\d\d( \d{4}){4} \d[A-Z]\d\d \d{3} PAID",
    ),
    ("078-05-1120", "national_id", r"\d{3}-\d\d-\d{4}"),
    ("227.5.21.1", "ipv4", r"\d{3}\.\d\.\d\d\.\d"),
    ("2001:db8::ff00:42", "ipv6", r"\d{4}:[a-f]{2}\d::[a-f]{2}\d\d:\d\d"),
    (
        'TOKEN = "9233A8ECF7C5B09FE5949719B6B82BC4"!!',
        "secret",
        r'TOKEN = "[0-9A-F]{32}"!!',
    ),
    ("password: hunter2hunter", "secret", r"password: [a-z]{6}\d[a-z]{6}"),
    (
        f"eyJ{'bc1' * 6}.{'df2' * 6}.{'gh3' * 6}.",
        "secret",
        r"eyJ(?!.*(bc1|df2|gh3){2})(([a-z]{2}\d){6}\.){3}",
    ),
    ("00-00-5E-00-53-AF", "mac_address", r"\d\d-\d\d-\d[A-F]-\d\d-\d\d-[A-F]{2}"),
    (
        "at 742 Old Quill Road.",
        "street_address",
        r"at [1-9]\d\d [A-Z][a-z]{2} (?!Quill)[A-Z][a-z]{4} Road\.",
    ),
    ("Mühlenstraße 12", "street_address", r"(?!Mühlen)[A-Z][a-z]{5}straße [1-9]\d"),
    (
        "8, rue de la Plume",
        "street_address",
        r"[1-9], rue de la (?!Plume)[A-Z][a-z]{4}",
    ),
    (
        "Calle del Tintero, 5",
        "street_address",
        r"Calle del (?!Tintero)[A-Z][a-z]{6}, [1-9]",
    ),
    ("Ms. Okafor", "name", r"Ms\. [A-Z][a-z]+"),
    ("Ольга Кузнецова", "name", "[А-Я][а-я]+[ая] [А-Я][а-я]+ова"),
    ("Νίκος Παπαδόπουλος", "name", "[Α-Ω][ά-ώ]+ς [Α-Ω][ά-ώ]+ς"),
]
PII_FREE_TEXTS = [
    "Licensed under the Apache License, Version 2.0. See the GNU General Public License, version 3.",
    "On 2021-03-04 at 10:30:15, 1,200,300 units cost 45.99; pi/10 is 0.314159265358979 in v1.2.3.4.5 @home.",
    "Runs 01 02 03 04 05 06 ended at 21-03-04-10-30-15, when 3 men crossed the Street in 12 Easy Steps.",
    "I met Mary. Then the key: something else, and std::vector too.",
]


def run_pii_replacement(spark, texts, secret="made up"):
    result = pseudonymize_pii(documents(spark, enumerate(texts)), secret)
    return sorted(result.select("doc_id", "text", "n_replaced", "kinds").collect())


@pytest.fixture(scope="module")
def outcomes(spark):
    texts = [text for text, _, _ in PII_CASES]
    return dict(zip(texts, run_pii_replacement(spark, texts)))


@pytest.mark.parametrize(("text", "kind", "pattern"), PII_CASES)
def test_surrogate_preserves_original_format(outcomes, text, kind, pattern):
    assert outcomes[text].text != text
    assert outcomes[text].kinds == [kind]
    assert re.fullmatch(pattern, outcomes[text].text)


def test_surrogates_pass_checksum_and_ip_validation(outcomes):
    card = outcomes["4111 1111 1111 1111"].text.replace(" ", "")
    assert (
        sum(
            sum(divmod(int(digit) << pos % 2, 10))
            for pos, digit in enumerate(reversed(card))
        )
        % 10
        == 0
    )
    iban = outcomes["DE89 3704 0044 0532 0130 00"].text.replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert [
        ipaddress.ip_address(outcomes[text].text).version
        for text in ("227.5.21.1", "2001:db8::ff00:42")
    ] == [4, 6]


def test_surrogates_are_deterministic_per_secret(spark, outcomes):
    texts = list(outcomes)[:8]
    assert [row.text for row in run_pii_replacement(spark, texts)] == [
        outcomes[text].text for text in texts
    ]
    assert not {row.text for row in run_pii_replacement(spark, texts, "another")} & {
        row.text for row in outcomes.values()
    }


def test_mentions_of_same_entity_get_same_surrogate(spark):
    texts = [
        "Mary Quill met John Quill. Then Mary wrote to QUILL and Paris.",
        "Dr. Quill",
        "+1 (743) 555-3824|743.555.3824|Ann@x.example.org|ann@X.EXAMPLE.ORG|bob@x.example.org",
    ]
    story, titled_name, contacts = (
        row.text for row in run_pii_replacement(spark, texts)
    )
    match = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2\. Then \1 wrote to (\w+) and Paris\.", story
    )
    female_name, surname, male_name, upper_surname = match.groups()
    assert female_name.lower() in set(names.FEMALE_LATIN) - {
        "mary"
    } and male_name.lower() in set(names.MALE_LATIN) - {"john"}
    assert (upper_surname, titled_name) == (
        surname.upper(),
        f"Dr. {surname}",
    ) and surname != "Quill"
    intl_phone, national_phone, email, email_variant, other_email = contacts.split("|")
    assert re.sub(r"\D", "", intl_phone)[1:] == re.sub(r"\D", "", national_phone)
    assert (
        email.lower() == email_variant.lower() != other_email
        and email.split("@")[1] == other_email.split("@")[1]
    )


def test_replaces_every_part_of_a_long_name(spark):
    expected = {
        "Dr. Amelia Rose Whitfield came. Then Whitfield left.": r"Dr\. \w+ \w+ (\w+) came\. Then \1 left\.",
        "Ask Mary Amelia Rose Okafor Whitfield. Then go.": r"Ask( \w+){5}\. Then go\.",
        "Dr. Amelia R. J. Whitfield": r"Dr\. \w+ R\. J\. \w+",
        "Mary Okafor Prof. Mrs. Amelia Rose Whitfield": r"\w+ \w+ Prof\. Mrs\.( \w+){3}",
    }
    texts = [row.text for row in run_pii_replacement(spark, expected)]
    for text, pattern in zip(texts, expected.values()):
        assert re.fullmatch(pattern, text)
        assert not re.search(r"\b(Mary|Amelia|Rose|Okafor|Whitfield)\b", text)
    assert texts[-1].split()[4].lower() in names.FEMALE_LATIN


def test_replaces_entire_sequence_of_consecutive_names(spark):
    (row,) = run_pii_replacement(spark, ["Mary Rose " * 10_000 + "Okafor Whitfield"])
    assert row.n_replaced == 20_002


def test_format_variants_of_same_number_get_same_surrogate(spark):
    texts = [
        "+33 1 99 00 12 34|01.99.00.12.34|+33 (0)1 99 00 12 34",
        "00:00:5e:00:53:af|00-00-5E-00-53-AF",
    ]
    for original, row in zip(texts, run_pii_replacement(spark, texts)):
        assert row.text != original
        assert (
            len(
                {
                    re.sub(r"\W", "", variant).lower()[-9:]
                    for variant in row.text.split("|")
                }
            )
            == 1
        )


def test_infers_gender_of_unlisted_given_names_from_titles(spark):
    texts = [
        "Mrs. Adaeze Quill",
        "Dr. Adaeze Quill",
        "Herr Tjark Quill",
        "Mr. Тимур Петров",
        "Mrs. John Quill",
    ]
    mrs_name, dr_name, *male_names = (
        row.text.split()[1].lower() for row in run_pii_replacement(spark, texts)
    )
    assert mrs_name == dr_name and mrs_name in names.FEMALE_LATIN
    assert all(
        name in name_list
        for name, name_list in zip(
            male_names, (names.MALE_LATIN, names.MALE_CYRILLIC, names.MALE_LATIN)
        )
    )


def test_surrogates_avoid_collisions_and_real_values_in_small_value_space(spark):
    values = [f"{vowel}{digit}@example.org" for vowel in "aeiou" for digit in range(8)]
    values += [f"Mr. {name.title()}" for name in names.MALE_LATIN]
    surrogates = [row.text for row in run_pii_replacement(spark, values)]
    assert len(set(surrogates) - set(values)) == len(values)


def test_retries_materialize_only_rejected_candidates(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df, **aggregates):
        materialized_df, metrics = materialize_and_measure(df, **aggregates)
        row_counts.append(materialized_df.count())
        return materialized_df, metrics

    monkeypatch.setattr(
        "mailtremor.llm.surrogates.materialize_and_measure", materialize_spy
    )
    entities_df = spark.range(20_000, 22_000).selectExpr(
        "struct('phone' AS kind, string(id) AS canonical) AS entity"
    )
    surrogate_by_value = {
        row.entity.canonical: row.surrogate
        for row in assign_surrogates(entities_df, "made up").collect()
    }
    assert len(set(surrogate_by_value.values()) - set(surrogate_by_value)) == 2_000
    assert row_counts[0] == 2_000 and 0 < sum(row_counts[1:]) < 200


def test_edge_case_and_pii_free_rows_are_unchanged(spark):
    rows = [*make_edge_case_rows(), *enumerate(PII_FREE_TEXTS)]
    input_df = documents(spark, rows)
    result = pseudonymize_pii(input_df.withColumnRenamed("lang", "kinds"), "made up")
    assert set(result.columns) == {*input_df.columns, "n_replaced", "kinds"} - {"lang"}
    assert sort_rows(
        result.select("doc_id", "text", "n_replaced").collect()
    ) == sort_rows((*row, 0) for row in rows)


def test_rows_with_duplicate_or_null_ids_keep_their_own_text(spark):
    long_text = generate_text(50_000, 1)
    rows = [
        (1, "a 10.0.0.1"),
        (1, "a 10.0.0.1"),
        (1, "b 10.0.0.1 c"),
        (None, "d 10.0.0.1"),
        (2, f"{long_text} 10.0.0.1"),
    ]
    result = sort_rows(
        pseudonymize_pii(documents(spark, rows), "made up")
        .select("doc_id", "text")
        .collect()
    )
    surrogate = result[0][1].removeprefix("d ")
    assert surrogate != "10.0.0.1"
    assert result == sort_rows(
        (doc_id, text.replace("10.0.0.1", surrogate)) for doc_id, text in rows
    )


def test_query_replaces_all_pii_and_preserves_other_text(spark, medium_tables):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b|\b[0-9a-fA-F]{40}\b"
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(medium_tables, "documents")
    }
    original_pii = {
        value for text in texts.values() for value in pii_pattern.findall(text)
    }
    result = queries.pseudonymised_documents(spark, medium_tables).collect()
    assert original_pii and not original_pii & {
        value for row in result for value in pii_pattern.findall(row.text)
    }
    masked_texts = {
        doc_id: pii_pattern.sub("#", text) for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: pii_pattern.sub("#", row.text) for row in result
    } == masked_texts


def test_empty_input_returns_no_rows(spark):
    assert run_pii_replacement(spark, []) == []
