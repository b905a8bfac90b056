"""All names, addresses and numbers in these tests are synthetic."""

import hmac
import ipaddress
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from driftload.llm.jobs import SURROGATE_KEY_SETTING, pseudonymize_documents
from driftload.llm.personal_data import GIVEN_NAMES
from driftload.llm.surrogate_values import hmac_sha256
from driftload.llm.surrogates import (
    assign_surrogates,
    pseudonymize_batch,
    replace_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    preserves_clashing_columns,
)

TEXTS = {
    "email": "Jo.Doe7@mail.example.org | jo.doe7@MAIL.example.org | иван@пример.рф | ab@cd.io",
    "phone": "+1 (202) 555-0143 | 202.555.0143 | +12025550143 | +49 30 1234567",
    "card": "4111111111111111 | 4111 1111 1111 1111 | 3782-822463-10005 | "
    "5111111111111112 | 1700000000001",
    "other": "192.0.2.41 | 2001:db8::8a2e:7334 | 078-05-1120",
    "latin": "Maria Quillfeather | Mr. Zebulon Quillfeather | QUILLFEATHER | Prof. Dr. Peter Oake",
    "again": "Maria Quillfeather wrote to jo.doe7@mail.example.org.",
    "scripts": "Ольга Белова | Сергей Белов | Ελένη Μαύρου",
    "plain": "Big Ben rang 12 times at 10:30:00 on 2024-01-02, in version 1.2.3.4.5. Quillfeather?",
}


def shape(text):
    return "".join(
        unicodedata.category(char) if char.isalnum() else char for char in text
    )


def digits(text):
    return re.sub(r"\D", "", text)


def collect_surrogate_texts(spark, key):
    result = replace_personal_data(documents(spark, enumerate(TEXTS.values())), key)
    return dict(zip(TEXTS, (row.text for row in result.sort("doc_id").collect())))


@pytest.fixture(scope="module")
def new(spark):
    return collect_surrogate_texts(spark, "first key")


@pytest.mark.parametrize("name", ["email", "phone", "card"])
def test_surrogates_preserve_format(new, name):
    assert shape(new[name]) == shape(TEXTS[name])
    assert all(original not in new[name] for original in TEXTS[name].split(" | ")[:3])


def test_entity_has_same_surrogate_across_formats(new):
    emails, phones, cards = (
        new[name].split(" | ") for name in ("email", "phone", "card")
    )
    assert (
        emails[0].lower() == emails[1].lower() == new["again"].split()[-1].rstrip(".")
    )
    assert emails[0].endswith(".org") and re.fullmatch(r"[а-я]+@[а-я]+\.рф", emails[2])
    assert digits(phones[0]) == "1" + digits(phones[1]) == digits(phones[2])
    assert phones[3].startswith("+49 ") and phones[3] != "+49 30 1234567"
    assert cards[0] == digits(cards[1])


def test_numeric_surrogates_are_valid(new):
    *cards, non_card = new["card"].split(" | ")
    for card in map(digits, cards):
        luhn_products = (
            int(digit) * (1 + index % 2) for index, digit in enumerate(card[::-1])
        )
        assert sum(sum(divmod(product, 10)) for product in luhn_products) % 10 == 0
    assert [card[0] for card in cards] == [
        "4",
        "4",
        "3",
        "5",
    ] and non_card == "1700000000001"
    originals, (ipv4, ipv6, ssn) = TEXTS["other"].split(" | "), new["other"].split(
        " | "
    )
    assert [ipaddress.ip_address(address).version for address in (ipv4, ipv6)] == [4, 6]
    assert [shape(ipv4), shape(ssn)] == [shape(originals[0]), shape(originals[2])]
    assert not {ipv4, ipv6, ssn} & set(originals)


def test_name_surrogates_preserve_gender_script_and_shared_surnames(new):
    maria, zebulon, uppercase_name, peter = (
        person.split() for person in new["latin"].split(" | ")
    )
    assert maria[0] in set(GIVEN_NAMES["Latin", "female"]) - {"Maria"}
    assert {zebulon[1], peter[2]} <= set(GIVEN_NAMES["Latin", "male"]) - {"Peter"}
    assert (
        maria[1] == zebulon[2] == uppercase_name[0].title() != "Quillfeather"
        and uppercase_name[0].isupper()
    )
    assert (zebulon[0], *peter[:2]) == ("Mr.", "Prof.", "Dr.") and peter[3] not in (
        maria[1],
        "Oake",
    )
    assert new["again"].split()[:2] == maria
    olga, sergei, eleni = (person.split() for person in new["scripts"].split(" | "))
    assert olga[0] in GIVEN_NAMES["Cyrillic", "female"] and olga[1].endswith("нова")
    assert sergei[0] in GIVEN_NAMES["Cyrillic", "male"] and sergei[1].endswith("нов")
    assert eleni[0] in GIVEN_NAMES["Greek", "female"] and eleni[1].endswith("πουλου")


def test_text_without_pii_is_unchanged(new):
    assert new["plain"] == TEXTS["plain"]


def test_surrogates_are_deterministic_per_key(spark, new):
    assert collect_surrogate_texts(spark, "first key") == new
    assert collect_surrogate_texts(spark, "second key")["email"] != new["email"]
    for key in ("short", "long" * 30):
        digest = spark.range(1).select(hmac_sha256(key, lit("é"))).first()[0]
        assert digest == hmac.new(key.encode(), "é".encode(), "sha256").hexdigest()


def test_surrogates_do_not_collide_in_small_value_spaces(spark):
    entities = [("ipv4", ".".join(f"{number:04d}"), None) for number in range(5000)]
    entities += [("name", f"name{number}", "female") for number in range(200)]
    entities_df = spark.createDataFrame(
        entities, "kind string, value string, role string"
    )
    surrogate_by_value = dict(
        assign_surrogates(entities_df, "key").select("value", "surrogate").collect()
    )
    assert len(set(surrogate_by_value.values())) == len(entities)
    assert not surrogate_by_value.keys() & surrogate_by_value.values()


def test_ledger_keeps_surrogates_consistent_and_unique_across_batches(spark, tmp_path):
    rows = [(number, ".".join(f"{number:04d}")) for number in range(1000, 2500)]
    first_batch = pseudonymize_batch(documents(spark, rows[:1000]), "key", None)
    first_batch.ledger.write.parquet(f"{tmp_path}/ledger")
    stored_ledger = spark.read.parquet(f"{tmp_path}/ledger")
    second_batch = pseudonymize_batch(
        documents(spark, rows[500:]), "key", stored_ledger
    )
    first_texts, second_texts = (
        dict(batch.docs.select("doc_id", "text").collect())
        for batch in (first_batch, second_batch)
    )
    assert all(
        first_texts[doc_id] == second_texts[doc_id] for doc_id, _ in rows[500:1000]
    )
    originals = [text for _, text in rows]
    surrogates = {*first_texts.values(), *second_texts.values()}
    assert len(surrogates) == len(rows)
    assert set(first_texts.values()).isdisjoint(originals[:1000])
    assert surrogates.difference(first_texts.values()).isdisjoint(originals)
    entries = second_batch.ledger.collect()
    assert sorted(entry.surrogate for entry in entries) == sorted(surrogates)
    assert all(re.fullmatch("[0-9a-f]{64}", digest) for _, digest, _ in entries)


def test_edge_case_rows(spark, large_plans):
    long_text = "x" * 1_000_000 + " mail ab@cd.io or" * 20_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ab@cd.io"),
        *[(1, "ab@cd.io!")] * 2,
        (1, long_text),
    ]
    result = replace_personal_data(
        with_clashing_columns(documents(spark, rows)), "key"
    ).collect()
    surrogate = next(row.text for row in result if row.doc_id is None)
    assert surrogate != "ab@cd.io" and preserves_clashing_columns(result)
    assert Counter((row.doc_id, row.text, row.n_replaced) for row in result) == Counter(
        (doc_id, text and text.replace("ab@cd.io", surrogate), (text or "").count("@"))
        for doc_id, text in rows
    )
    assert replace_personal_data(documents(spark, []), "key").count() == 0


def test_job_replaces_only_pii_without_python_udfs(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|(?:\d+\.){3}\d+|\b\d{16}\b"
    )
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    result = pseudonymize_documents(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", result._jdf.queryExecution().toString())
    rows = result.collect()
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for doc_id, text, n_replaced in rows:
        originals = pii_pattern.findall(texts[doc_id])
        assert n_replaced == len(originals) and not any(
            original in text for original in originals
        )
        assert pii_pattern.split(text) == pii_pattern.split(texts[doc_id])


def test_job_warns_when_using_default_key(spark, tmp_path, caplog):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pseudonymize_documents(spark, str(tmp_path), key="made up for this test")
    assert SURROGATE_KEY_SETTING not in caplog.text
    pseudonymize_documents(spark, str(tmp_path))
    assert SURROGATE_KEY_SETTING in caplog.text
