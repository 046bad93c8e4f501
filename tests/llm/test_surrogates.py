"""All names, addresses and numbers in these tests are synthetic."""

import re
from ipaddress import IPv4Address, IPv6Address

from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tests.support import get_executed_plan, collect_sorted_rows
from yardbook.llm.personal_data import GIVEN_NAMES
from yardbook.llm.surrogates import assign_surrogates, replace_personal_data


def pseudonymise_texts(spark, texts, key="test key"):
    result_df = replace_personal_data(create_documents_df(spark, enumerate(texts)), key)
    return [content for _, content in collect_sorted_rows(result_df, "doc_id", "text")]


def extract_digits(content):
    return re.sub(r"\D", "", content)


def passes_luhn(number):
    weighted = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(extract_digits(number)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0


def test_surrogates_preserve_format_and_are_deterministic_per_entity_and_key(spark):
    numbers = [
        "+1 (212) 555-0142",
        "212.555.0142",
        "+49 30 1234567",
        "4111 1111 1111 1111",
    ]
    numbers += ["4111111111111111", "3782-822463-10005", "192.0.2.17", "078-05-1120"]
    texts = [
        *numbers,
        "jo.b42@mail.example.com",
        "JO.B42@MAIL.EXAMPLE.COM",
        "Bob Quellmar",
    ]
    surrogates = pseudonymise_texts(spark, texts)
    (
        phone,
        same_phone,
        intl_phone,
        card,
        same_card,
        short_card,
        address,
        _,
        email,
        upper_email,
        _,
    ) = surrogates

    assert not set(surrogates) & set(texts)
    for original, surrogate in zip(numbers, surrogates):
        assert re.sub(r"\d", "0", surrogate) == re.sub(r"\d", "0", original)
    assert extract_digits(phone) == "1" + extract_digits(
        same_phone
    ) and intl_phone.startswith("+49 ")
    assert (
        extract_digits(card) == same_card
        and passes_luhn(card)
        and passes_luhn(short_card)
    )
    assert IPv4Address(address)
    assert re.fullmatch(r"[a-z]{2}\.[a-z]\d\d@[a-z]{4}\.example\.org", email)
    assert upper_email == email.upper()
    assert not set(surrogates) & set(
        pseudonymise_texts(spark, texts, "another key" * 9)
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark, either_size):
    texts = [
        "Maria Quellmar met Peter Quellmar. Quellmar thanked Maria and Dr. Zorvarro.",
        "Иван Зорваров и Ольга Зорварова",
        "Ελένη Ζορβάρου",
        "Ms. Quellmar",
    ]
    latin, cyrillic, greek, other_doc = pseudonymise_texts(spark, texts)
    pattern = r"(\w+) (\w+) met (\w+) \2\. \2 thanked \1 and Dr\. (\w+)\."
    female_name, surname, male_name, doctor_name = re.fullmatch(pattern, latin).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert (
        len(
            {
                female_name,
                surname,
                male_name,
                doctor_name,
                "Maria",
                "Peter",
                "Quellmar",
                "Zorvarro",
            }
        )
        == 8
    )
    assert other_doc == f"Ms. {surname}"

    male_name, stem, female_name = re.fullmatch(
        r"(\w+) ([А-я]+)ов и (\w+) \2ова", cyrillic
    ).groups()
    assert (
        male_name in GIVEN_NAMES["Cyrillic", "male"]
        and female_name in GIVEN_NAMES["Cyrillic", "female"]
    )
    assert stem != "Зорвар"
    assert re.fullmatch(r"(\w+) [Α-ω]+ου", greek)[1] in GIVEN_NAMES["Greek", "female"]


def test_iban_surrogates_preserve_country_and_format_and_pass_checksum(spark):
    accounts = [
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "GB82WEST12345698765432",
    ]
    surrogates = pseudonymise_texts(spark, accounts)
    assert surrogates[0].replace(" ", "") == surrogates[1] and not set(
        surrogates
    ) & set(accounts)
    for original, surrogate in zip(accounts, surrogates):
        pattern = re.sub(r"\d", r"\\d", re.sub("[A-Z]", "[A-Z]", original[2:]))
        assert re.fullmatch(original[:2] + pattern, surrogate)
        rotated = (surrogate[4:] + surrogate[:4]).replace(" ", "")
        assert int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


def test_network_addresses_stay_valid_and_distinct(spark):
    hosts = ["2001:db8:0:0:0:ff00:42:8329", *(f"fe80::{i:x}" for i in range(16))]
    clean_text = "face::add at 12:30:45 on 2022-10-05, part DE12 3456"
    texts = [clean_text, "00:00:5e:00:53:af", "00-00-5E-00-53-AF", *hosts]
    unchanged, mac, same_mac, *surrogate_hosts = pseudonymise_texts(spark, texts)
    assert unchanged == clean_text
    assert re.fullmatch(r"[\da-f]{2}(:[\da-f]{2}){5}", mac) and mac not in texts
    assert same_mac == mac.upper().replace(":", "-")
    assert len(
        set(map(IPv6Address, surrogate_hosts)) - set(map(IPv6Address, hosts))
    ) == len(hosts)
    assert all(IPv6Address(host).is_link_local for host in surrogate_hosts[1:])


def test_replaces_unlisted_names_after_introduction_phrase(spark):
    texts = ["My name is Tovrik Quellmar. Ask for Quellmar.", "Je m'appelle Tovrik."]
    english, french = pseudonymise_texts(spark, texts)
    given_name, surname = re.fullmatch(
        r"My name is (\w+) (\w+)\. Ask for \2\.", english
    ).groups()
    assert (
        len({given_name, surname, "Tovrik", "Quellmar"}) == 4
        and french == f"Je m'appelle {given_name}."
    )


def test_surrogates_do_not_collide_in_dense_value_space(spark):
    values = {f"{a}.{b}.{c}.{d}" for a, b, c, d in map(str, range(1000, 4000))}
    entities_df = spark.createDataFrame(
        [("ip", value) for value in values], ["kind", "value"]
    )
    actual = assign_surrogates(entities_df, "test key").collect()
    assert sorted(row.value for row in actual) == sorted(values)
    assert len({row.surrogate for row in actual} - values) == len(values)


def test_handles_edge_case_rows_and_preserves_text_without_pii(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Version 1.2.3.4.5 of 2022-10-05 costs 1,299.00 @ Maria's. New York",
    ]
    many_emails = " ".join(f"user{i}@example.com," for i in range(5000))
    rows = [
        *enumerate(clean_texts),
        (100, many_emails),
        (None, "at 192.0.2.1."),
        (None, "at 192.0.2.1."),
    ]
    extra_columns = {"row": lit(1), "kind": lit(2), "n_replaced": lit("old")}
    result_df = replace_personal_data(
        create_documents_df(spark, rows).withColumns(extra_columns), "test key"
    )

    actual = collect_by_id(result_df)
    assert [tuple(actual[n])[1:] for n in range(len(clean_texts))] == [
        (t, 1, 2, 0) for t in clean_texts
    ]
    assert (
        actual[100].n_replaced
        == len(set(actual[100].text.split()) - set(many_emails.split()))
        == 5000
    )
    assert (
        collect_sorted_rows(result_df.where("doc_id IS NULL"), "text")
        == [(actual[None].text,)] * 2
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
