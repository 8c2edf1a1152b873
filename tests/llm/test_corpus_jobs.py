"""Corpus operators on small made-up tables with nulls, empty texts, copies and clashing columns."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicklens.llm import components, language, outliers, queries, repeats, simhash, site_quality, surrogates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, hash string, value long"
WORDS = [f"w{k}" for k in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    passage = " ".join(WORDS[:30])
    texts = [passage, passage, passage + " end", "a b " + passage + " c", None, "", " \n\t", " ".join(WORDS[50:90]),
             " ".join(WORDS[60:75]) + " " + " ".join(WORDS[200:240]), "x " * 5000, "one"]
    rows = [(k, t, None if k == 3 else "en", None if k == 2 else "s", None, "clash", "clash", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, passage, None, None, None, None, None, None), rows[7]], SCHEMA)


def _without_repeats(rows, window):
    cut = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in cut:
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, 1e18), 1e17 if i is None else i)
    result = []
    for i, words in cut:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < (1e17 if i is None else i):
                gone |= set(range(k, k + window))
        result.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return Counter(result)


@pytest.mark.parametrize("window", [5, 13, 29])
def test_repeated_passages_match_brute_force(docs, window):
    expected = _without_repeats([(r["doc_id"], r["text"]) for r in docs.collect()], window)
    assert Counter(map(tuple, repeats.drop_repeats(docs, window=window).collect())) == expected


def test_rows_without_an_id_are_spread_over_chunks(spark, docs, monkeypatch):
    rows = spark.range(1000).select(F.lit(2 ** 63 - 1).alias("doc_id"), F.xxhash64("id").alias("digest"))
    sizes = [r["count"] for r in rows.groupBy(repeats.chunk_number(10)).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 200
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 2000)
    table = docs.select("doc_id", "text").union(docs.select(F.lit(None).cast("long"), F.concat(F.lit("so "), "text")))
    expected = _without_repeats([(r["doc_id"], r["text"]) for r in table.collect()], 13)
    assert Counter(map(tuple, repeats.drop_repeats(table).collect())) == expected


def test_simhash_groups(docs):
    rows = simhash.simhash_groups(docs).collect()
    assert len(rows) == docs.count()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group[0] == group[1] == 0 and group[None] == 0
    assert group[4] == group[5] == group[6] == 4 and group[10] == 10
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_groups_match_all_pairs(spark):
    """Fingerprints of made-up texts with a few words changed, linked by comparing every pair."""
    texts = [" ".join(WORDS[(k * 31 + j * (k % 7 + 1)) % 400] for j in range(150)) for k in range(60)]
    texts += [t.replace(t.split()[40 + k % 100], "other", 1) for k, t in enumerate(texts * 3)] + [None, "", "one"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint(t, 4) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        before = list(least)
        for a, b in ((a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4):
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            break
    found = simhash.simhash_groups(rows).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == least and len(set(least)) < len(texts) - 20
    assert [r["fingerprint"] for r in found] == [f"{p:016x}" for p in prints]


def test_one_document_of_each_group_stays(spark, docs):
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    group = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(docs).collect()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g for g in group.values()})
    # Two texts under one id: the copy goes, the other text stays.
    rows = [(1, " ".join(WORDS[:50])), (2, " ".join(WORDS[:50])), (2, " ".join(WORDS[90:160])), (None, " ".join(WORDS[200:260]))]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows * 2, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[3]} and kept.count() == 3


def test_large_shards_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_TREE", 5)
    values = spark.createDataFrame([(1 << k,) for k in range(40)], "value long")
    roots = components.connected_components(simhash.near_links(values, 4, 6, 2))
    assert {r["root"] for r in roots.collect()} == {1} and roots.count() == 40


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_surrogates_are_distinct_consistent_and_typed(spark):
    # Made-up people and addresses.
    people = [f"ann{k}@mail.example.com" for k in range(40)]
    rows = [(k, f"Write to {p.upper() if k % 2 else p}, again {p}; Mrs. Anna Blum, +49 (030) 123-{k:04d}.") for k, p in enumerate(people)]
    rows += [(90, None), (91, ""), (92, "nothing here"), (93, "Господин Иван Петров")]
    out = {r["doc_id"]: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    mails = [re.findall(r"\S+@[\w.]+\w", out[k]["text"]) for k in range(40)]
    assert all(len(set(m)) == 1 for m in mails) and len({m[0] for m in mails}) == 40
    assert not {m[0] for m in mails} & set(people)
    women = {name for (sex, _), names in surrogates.NAMES.items() if sex == "f" for name in names}
    names = {re.search(r"Mrs\. (\w+) (\w+)", out[k]["text"])[0] for k in range(40)}
    assert len(names) == 1 and names.pop().split()[1] in women
    assert all(re.search(r"\+49 \(\d{3}\) \d{3}-\d{4}\.$", out[k]["text"]) for k in range(40))
    assert out[90]["text"] is None and out[91]["text"] == "" and out[92]["n_entities"] == 0
    assert re.fullmatch(r"Господин [А-Я][а-я]+ [А-Я][а-я]+", out[93]["text"]) and "Петров" not in out[93]["text"]


def test_surnames_keep_their_surrogate_and_scarce_numbers_get_longer_ones(spark):
    # Made-up people, and all telephone numbers of one short format.
    numbers = [f"+1 {k // 100} {k % 100:02d}" for k in range(1000)]
    rows = [(1, "Mrs. Anna Blum met Mr. Blum, Frau Olga Blum and Herr Blum-Kern."), (2, "; ".join(numbers) + "."), (3, "Ms. Blum")]
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    people = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr\. (\w+), Frau (\w+) (\w+) and Herr (\w+-\w+)\.", out[1]).groups()
    assert people[1] == people[2] == people[4] == out[3].split()[1] != "Blum" and people[0] != people[3]
    replaced = out[2].rstrip(".").split("; ")
    assert len(set(replaced)) == 1000 and not set(replaced) & set(numbers) and all(n.startswith("+1 ") for n in replaced)


def test_national_numbers_and_long_names_are_replaced_whole(spark):
    # Made-up people and numbers.
    numbers = ["(212) 555-0100", "030 1234567", "030/1234568", "212-555-0101", "1-800-555-0102", "01 23 45 67 89", "(030) 1234569",
               "07911 123456", "0049 30 1234567"]
    names = ["Mr John Fitzgerald Kennedy", "Mrs McDonald", "Mr O'Brien", "Frau Anna von der Blum", "Mr John F. Kennedy", "Mr Kennedy",
             "Herr van Kern"]
    others = ["01.02.2024", "2024-01-02", "1 050 000 000", "0317-8471", "0.12345678", "3.14159 2653", "Mr and Mrs", "978-3-16-148410-0"]
    rows = list(enumerate(f"See {v}, or not." for v in numbers + names + others))
    out = [r["text"] for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    for number, text in zip(numbers, out):
        shape = re.sub(r"\\?\d", r"\\d", re.escape(number))
        assert re.fullmatch(f"See {shape}, or not.", text) and number not in text
    people = [re.fullmatch(r"See \w+ (.+), or not\.", t)[1].split() for t in out[len(numbers):-len(others)]]
    assert [len(p) for p in people] == [3, 1, 1, 2, 2, 1, 1] and people[0][-1] == people[4][-1] == people[5][0]
    assert not {w for p in people for w in p} & set(" ".join(names).replace("Mc", "Mc ").split())
    assert not any("Donald" in w or "Brien" in w for p in people for w in p)
    assert out[-len(others):] == [t for _, t in rows[-len(others):]]


def test_quality_counts_and_outliers(spark, docs):
    counted = {r["doc_id"]: r for r in outliers.judge_documents(docs).collect()}
    assert (counted[9]["n_words"], counted[9]["n_repeat_words"], counted[9]["kept"]) == (5000, 5000, False)
    assert (counted[4]["n_words"], counted[4]["word_chars"], counted[10]["kept"]) == (0, 0, False)
    plain = [(k, " ".join(WORDS[(k * 7 + j * (k % 5 + 1)) % 400] for j in range(60)), "en", "s") for k in range(300)]
    noisy = [(900 + k, " ".join(w + "###" for w in WORDS[k:k + 60]), "en", "s") for k in range(5)]
    judged = outliers.judge_documents(spark.createDataFrame(plain + noisy, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in judged.where("not kept and not base_failed").collect()} == {i for i, _, _, _ in noisy}
    assert outliers.judge_documents(docs.limit(0)).count() == 0


def test_held_out_languages_and_quality(spark, sf001):
    found = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    heldout = found.where("held_out")
    assert heldout.where("lang = lang_pred").count() >= 0.98 * heldout.count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    scored = site_quality.score_quality(table, labels.where("doc_id % 3 > 0"), "source", "lang")
    unseen = scored.join(labels.where("doc_id % 3 = 0").select("doc_id", F.col("quality").alias("label")), "doc_id")
    assert unseen.where("kept = (label = 1)").count() >= 0.95 * unseen.count()


def test_language_of_texts_without_letters(spark, docs):
    model = language.fit_languages(docs)
    out = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language.predict_language(model, "text").alias("p")).collect()}
    assert out[4]["lang"] == out[5]["lang"] == "und" and out[0]["lang"] == "en" and 0 <= out[0]["score"] <= 1
    empty = language.fit_languages(docs.limit(0))
    assert docs.select(language.predict_language(empty, "text").alias("p")).where("p.lang != 'und'").count() == 0


def test_encoded_digest(spark, sf0001):
    row = queries.encoded_documents(spark, sf0001).first()
    assert row["n_tokens"] > 0 and len(row["ids_sha256"]) == len(hashlib.sha256().hexdigest())


def test_short_benchmark_items_drop_no_document(spark, sf0001, tmp_path):
    schema = spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").schema
    items = [("1", "Paris"), ("2", " ".join(WORDS[:9])), ("3", " ".join(WORDS[20:30])), ("4", None)]
    spark.createDataFrame(items, "item_id string, text string").select(*[F.col(f.name).cast(f.dataType) for f in schema]) \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["We saw Paris", " ".join(WORDS[:15]), "so " + " ".join(WORDS[18:32]), " ".join(WORDS[20:29])]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3]


def test_pipeline_runs_on_odd_tables(spark, odd_dir):
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["language_id", "simhash_near_dedup", "benchmark_decontamination", "secret_scan", "bpe_encoding"]
    result = corpus_pipeline.run(spark, odd_dir)
    total = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert 0.7 * total < result.count() < total


def test_a_document_is_judged_by_the_others_of_its_path(spark):
    # Two hosts, one path of a single document; all texts are alike, so only labels tell documents apart.
    rows = [(k, "same words here", "a" if k < 40 else "b", "x" if k else "lone") for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = lambda lone: spark.createDataFrame([(k, lone if k == 0 else int(k >= 40)) for k in range(80)], "doc_id long, quality int")
    good, bad = ({r["doc_id"]: r for r in site_quality.score_quality(table, labels(q), "host", "path").collect()} for q in (1, 0))
    # A lone document's path says no more than its host, and its host is known from the others.
    assert all(found[0]["path_share"] == pytest.approx(found[0]["host_share"]) for found in (good, bad))
    assert good[0]["host_share"] < 0.2 and bad[0]["host_share"] < 0.2 and good[50]["path_share"] > 0.8
    assert not site_quality.score_quality(table.limit(0), labels(1), "host", "path").count()
