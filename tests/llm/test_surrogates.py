"""All names, addresses and numbers in this file are synthetic test data."""

import hmac
import ipaddress
import re

import pytest
from pyspark.sql.functions import lit

from riskloom.llm import queries, surrogates
from riskloom.llm.entities import ALL_GIVEN_NAMES, GIVEN_NAMES
from riskloom.llm.surrogates import replace_personal_data
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_documents,
)
from tests.support import column, physical_plan

KEY = b"a key for the tests"

SAMPLES = {
    "person": "Mary Smith met Dr. John O'Neill-Ward. SMITH and Mary thanked O'Neill-Ward, not Smithy or Paul.",
    "unlisted": "Dr. Amara Okafor met Mary Jane Oduya. My name is Tiago Quist, said Quist to Okafor.",
    "accounts": "GB82 WEST 1234 5698 7654 32, DE89370400440532013000, NL91 ABNA 0417 1643 00",
    "russian": "Анна Петрова и Иван Петров",
    "mail": "To éva.b7@mail3.example.com, ÉVA.B7@MAIL3.EXAMPLE.COM or bob@mail3.example.com.",
    "phone": "+1 (212) 555-0134 is 212.555.0134, not +49 30 1234567",
    "card": "4111 1111 1111 1111 = 4111111111111111",
    "other": "10.0.200.7, 078-05-1120, DE89 3704 0044 0532 0130 00",
    "again": f"{generate_text(40_000, 0)} Mrs. Smith 10.0.200.7",
    "clean": "Version 2.0 of 1999, 3.14159265358979, a1234567890123456, 999.1.1.1 and Mary",
}


def shape(text):
    """Map letters and digits to character classes, normalizing given names since their surrogates vary in length."""
    text = re.sub(rf"\b(?:{'|'.join(ALL_GIVEN_NAMES)})\b", "Given", text)
    return re.sub(
        r"[^\W\d]",
        lambda match: "A" if match[0].isupper() else "a",
        re.sub(r"\d", "0", text),
    )


def pseudonymize_texts(spark, texts, key=KEY):
    return column(
        replace_personal_data(documents(spark, enumerate(texts)), key), "text", "doc_id"
    )


@pytest.fixture(scope="module")
def replaced(spark):
    return dict(zip(SAMPLES, pseudonymize_texts(spark, SAMPLES.values())))


def test_surrogates_preserve_format_and_non_pii_text(replaced):
    assert list(map(shape, replaced.values())) == list(map(shape, SAMPLES.values()))
    assert (
        replaced["clean"] == SAMPLES["clean"]
        and replaced["again"][:-16] == SAMPLES["again"][:-16]
    )
    originals = "Smith ,Neill,Петров,b7@,example,555-0134,1234567,1111 1111,10.0.200,05-1120,3704".split(
        ","
    )
    assert not [
        original
        for original in originals
        for name, text in replaced.items()
        if name != "clean" and original in text
    ]


def test_names_preserve_gender_script_and_coreference(replaced):
    pattern = r"(\w+) (\w+) met Dr\. (\w+) (\S+)\. (\w+) and \1 thanked \4, not Smithy or Paul\."
    given_name, surname, other_given_name, _, uppercase_surname = re.fullmatch(
        pattern, replaced["person"]
    ).groups()
    assert given_name in set(GIVEN_NAMES["Latin", "female"].split()) - {"Mary"}
    assert other_given_name in set(GIVEN_NAMES["Latin", "male"].split()) - {"John"}
    assert (
        uppercase_surname == surname.upper() and f"Mrs. {surname} " in replaced["again"]
    )

    female_name, male_name = re.fullmatch(
        "(\\w+) [А-я]+ова и (\\w+) [А-я]+ов", replaced["russian"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"].split()
        and male_name in GIVEN_NAMES["Cyrillic", "male"].split()
    )


def test_replaces_every_word_of_unlisted_names(replaced):
    assert re.fullmatch(
        r"Dr\. \w+a (\w+) met [\w ]+\. My name is \w+o (\w+), said \2 to \1\.",
        replaced["unlisted"],
    )
    assert not re.search(
        "Amara|Okafor|Mary|Jane|Oduya|Tiago|Quist", replaced["unlisted"]
    )


def test_surrogate_ibans_have_valid_checksums(replaced):
    ibans = replaced["accounts"].replace(" ", "").split(",")
    assert [iban[:2] for iban in ibans] == ["GB", "DE", "NL"]
    for iban in ibans:
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert ibans[1] in replaced["other"].replace(" ", "")


def test_surrogate_ssns_and_phone_numbers_use_valid_ranges(spark):
    for text in pseudonymize_texts(
        spark, [f"123-45-{n:04} (212) 555-{n:04} (030) 555-{n:04}" for n in range(200)]
    ):
        assert re.fullmatch(
            r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4} \([2-9]\d\d\) \S{8} \(0\d\d\) \S{8}",
            text,
        )


def test_entity_format_variants_share_valid_surrogate(replaced):
    lower_email, upper_email, same_domain_email = re.findall(
        r"\S+@\S+\.com", replaced["mail"], re.I
    )
    assert (
        lower_email.upper() == upper_email
        and lower_email != same_domain_email
        and lower_email.split("@")[1] == same_domain_email.split("@")[1]
    )
    assert re.fullmatch(
        r"\+1 \((\d+)\) (\d+)-(\d+) is \1\.\2\.\3, not \+49 .*", replaced["phone"]
    )

    formatted_card, card_digits = replaced["card"].split(" = ")
    luhn_digits = "".join(
        str(int(digit) * (1 + index % 2))
        for index, digit in enumerate(reversed(card_digits))
    )
    assert (
        formatted_card.replace(" ", "") == card_digits
        and card_digits[0] == "4"
        and sum(map(int, luhn_digits)) % 10 == 0
    )
    assert replaced["again"].endswith(
        str(ipaddress.ip_address(replaced["other"].split(",")[0]))
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    addresses = [f"{letter}@a.org" for letter in "aeiouàáâ"] + [
        f"{n}.{m}.1.1" for n in range(10) for m in range(10)
    ]
    pseudonymized = pseudonymize_texts(spark, addresses)
    assert len(set(pseudonymized)) == len(addresses) and not set(pseudonymized) & set(
        addresses
    )


def test_surrogates_are_deterministic_per_key(spark, replaced, tight_limits):
    assert pseudonymize_texts(spark, [SAMPLES["card"]] * 30) == [replaced["card"]] * 30
    assert pseudonymize_texts(spark, [SAMPLES["card"]], b"another key") != [
        replaced["card"]
    ]
    assert spark.range(1).select(surrogates._hmac(KEY, lit("text"))).first()[
        0
    ] == hmac.digest(KEY, b"text", "sha256")


def test_preserves_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "a@b.org")] * 2]
    result_df = replace_personal_data(documents(spark, rows), KEY)
    assert result_df.columns == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "text",
        "n_replaced",
        "replaced_kinds",
    ]
    assert "Python" not in physical_plan(result_df)

    first, second, *edge_case_rows = result_df.orderBy("doc_id").collect()
    assert (
        first == second
        and first.text != "a@b.org"
        and (first.n_replaced, first.replaced_kinds) == (1, ["email"])
    )
    assert [
        (row.text, row.n_replaced, row.replaced_kinds) for row in edge_case_rows
    ] == [(text, 0, []) for text in EDGE_CASE_TEXTS]
    assert pseudonymize_texts(spark, []) == []


def test_replaces_corpus_pii_and_preserves_other_text(spark, data_dir):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\b\d{16}\b|(?:\(\d{3}\) )?\d{3}-\d{4}"
    )
    pseudonymized = dict(
        queries.texts_with_surrogates(spark, data_dir)
        .select("doc_id", "text")
        .collect()
    )
    originals = {
        doc_id: re.findall(pii_pattern, text)
        for doc_id, text in read_documents(data_dir)
    }
    assert any(originals.values())
    for doc_id, text in read_documents(data_dir):
        assert not any(
            original in pseudonymized[doc_id] for original in originals[doc_id]
        )
        assert re.sub(pii_pattern, "", pseudonymized[doc_id]) == re.sub(
            pii_pattern, "", text
        )
