"""Surrogates for names that are mentioned again, odd spellings, and very long values; all people and numbers are made up."""

import re

import pytest

from clicklens.llm.surrogates import NAMES, replace_personal_data

SCHEMA = "doc_id long, text string, kind string, value string, gender string"


@pytest.fixture(scope="module")
def replaced(spark):
    def run(texts):
        table = spark.createDataFrame([(k, t, "clash", "clash", "clash") for k, t in enumerate(texts)], SCHEMA)
        return [r["text"] for r in replace_personal_data(table, "key").orderBy("doc_id").collect()]
    return run


def test_later_mentions_of_a_name_are_replaced(replaced):
    out = replaced([
        "Mrs. Anna Blum arrived. Anna Blum spoke. Later Blum left, and Anna too; BLUMEN and Annabel stay.",
        "Anna Blum is no one here.",
        "MR JOHN SMITH signed. John Smith paid. Dr. Kern and Prof. Eva Kern-Ott came; Kern slept.",
        "Frau Dr. Olga Weiss und Olga.",
    ])
    first = re.fullmatch(r"Mrs\. (\w+) (\w+) arrived\. (\w+) (\w+) spoke\. Later (\w+) left, and (\w+) too; BLUMEN and Annabel stay\.", out[0])
    name, surname, *later = first.groups()
    assert later == [name, surname, surname, name] and name in NAMES["f", "latin"] and surname != "Blum"
    assert out[1] == "Anna Blum is no one here."
    capitals = re.fullmatch(r"MR (\w+) (\w+) signed\. (\w+) (\w+) paid\. Dr\. (\w+) and Prof\. (\w+) (\w+-\w+) came; (\w+) slept\.", out[2])
    a, b, c, d, kern, _, _, again = capitals.groups()
    assert (a, b) == (c.upper(), d.upper()) and a.isupper() and d != "Smith" and kern == again != "Kern"
    olga = re.fullmatch(r"Frau Dr\. (\w+) (\w+) und (\w+)\.", out[3])
    assert olga[1] == olga[3] in NAMES["f", "latin"]


def test_greek_addresses_and_card_numbers(replaced):
    out = replaced(["ελένη@mail.example.com", "Card 4111 1111 1111 1111."])
    local = out[0].split("@")[0]
    assert local != "ελένη" and re.fullmatch(r"[α-ωά-ώ]{5}", local)
    digits = [int(d) for d in re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4})\.", out[1])[1].replace(" ", "")]
    assert digits != [4, *[1] * 15] and sum(d if k % 2 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def test_very_long_values_return_a_result(replaced):
    texts = ["Mr " + "Abcde " * 100_000 + "end.", "a@" + "bb." * 300_000 + "com", "Mrs " + "Abcde-" * 100_000 + "Blum left.",
             "Name " * 200_000, "12 " * 300_000]
    out = replaced(texts)
    assert "Abcde" not in out[0] and out[0].startswith("Mr ") and out[0].endswith(" end.") and len(out[0].split()) == 100_002
    assert "Abcde" not in out[2] and out[2].endswith(" left.") and not out[1].startswith("a@bb.") and out[3:] == texts[3:]


def test_empty_table_and_texts(spark, replaced):
    assert replaced([None, "", "Mr", "Mr and Mrs"]) == [None, "", "Mr", "Mr and Mrs"]
    assert replace_personal_data(spark.createDataFrame([], SCHEMA), "key").count() == 0
