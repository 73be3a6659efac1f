"""The columns that corpus queries return, against plain versions of them. All
texts, addresses and numbers here are made up for the tests."""

import re
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from windowpeak.llm import host_rules, langid, pii, queries
from windowpeak.workspace import new_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PARTS = [
    "me@a.example.com", "+1 (555) 010-9999", "4111 1111 1111 1111", "10.0.0.1", "999.1.1.1", "x@y", "é ß", "UNDER the MIT license", "cc by-nc", "cc by nc",
    "Apache License, Version 2.0", "one two three four five six seven eight nine ten eleven", "a # b $ c", "\n", "same line\n", "12-34", "",
]


@pytest.fixture(scope="module")
def texts():
    rows = [(i, None if i % 17 == 16 else " ".join(PARTS[(i * k) % len(PARTS)] for k in range(1, i % 9 + 2)) * (1 + 8 * (i % 11 == 3))) for i in range(90)]
    return rows + [(90, ""), (91, rows[5][1]), (92, " ".join(f"u{k}@b.example.org 10.1.{k % 256}.9" for k in range(3000)))]


@pytest.fixture(scope="module")
def tables(spark, texts):
    folder = new_folder(spark, "small-tables")
    rows = [(i, t, [None, "en", "fr"][i % 3], f"s{i % 4}", None if t is None else len(t)) for i, t in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    items = [(1, "Two three four five six seven eight nine ten eleven"), (2, "MIT license"), (3, None), (4, "nowhere to be found")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def digest(text):
    return sha256(text.encode()).hexdigest()


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 13 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
}


def test_personal_data_counts_and_digest(spark, texts, tables):
    found = {r.doc_id: r for r in queries.personal_data_query(spark, tables).collect()}
    assert len(found) == len(texts)
    for i, text in texts:
        spans = {k: [m.span() for m in re.finditer(p, text or "") if ok(m[0], re.sub("[^0-9]", "", m[0]))] for k, (p, ok) in FORMS.items()}
        assert [found[i][f"n_{k}"] for k in FORMS] == [len(s) for s in spans.values()]
        assert found[i].base_sha256 == digest(",".join(f"{k}:{a}:{b}" for k, s in spans.items() for a, b in s))


def test_base_licences(spark, texts, tables):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = {r.doc_id: r for r in queries.license_scan_query(spark, tables).collect()}
    for i, text in texts:
        words = WORD.findall((text or "").lower())
        places = [(at, len(p.split()), label) for p, label in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(places))
        assert found[i].base_labels == ",".join(sorted({label for *_, label in places}))
        assert set(found[i].base_labels.split(",")) <= set(found[i]["labels"].split(",")) or not places


def test_host_rule_measures(spark, texts, tables):
    found = {r.doc_id: r for r in queries.host_rules_query(spark, tables).collect()}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(windows) < 1000 else set()
        lines = [line for line in (text or "").split("\n") if line.split()]
        expected = (len(words), sum(map(len, words)), sum((text or "").count(s) for s in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert found[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (found[i].base_failed and found[i].kept)


def test_manifest_tells_tampered_documents(spark, texts, tables):
    found = {r.doc_id: r for r in queries.dataset_manifest_query(spark, tables).collect()}
    for i, text in texts:
        values = (i, f"s{i % 4}", [None, "en", "fr"][i % 3], None if text is None else len(text), text)
        assert found[i].leaf == digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
        changed = crc32(str(i).encode()) % 5 == 0 and re.search("[A-Z]", text or "") is not None
        assert found[i].verified == (found[i].folded_root == found[i].root) == (not changed)


def test_benchmark_passages(spark, texts, tables):
    found = {r.doc_id: r for r in queries.benchmark_passages_query(spark, tables).collect()}
    for i, text in texts:
        joined = f" {' '.join(WORD.findall((text or '').lower()))} "
        items = [k for k, passage in ((1, " two three four five six seven eight nine ten eleven "), (2, " mit license ")) if passage in joined]
        assert (found[i].n_items, found[i].contaminated) == (len(items), bool(items))
        assert found[i].items_sha256 == digest(",".join(map(str, items)))


def test_unknown_numbers_in_the_wording_of_known_ones(spark):
    known = [(i, f"please call me on +1 555 0100 {100 + i} today {i * 'x'}") for i in range(12)]
    others = [(50 + i, f"please call me on 0555-0100777{i} today") for i in range(5)]
    found = pii.find_personal_data(spark.createDataFrame(known + others, "doc_id long, text string"))
    assert sorted(r.doc_id for r in found.where("doc_id >= 50 and size(spans) = 1").collect()) == [50, 51, 52, 53, 54]


def test_a_host_full_of_symbols_is_dropped(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(i, f"{text} {' '.join(f'#s{k}' for k in range(20 * (i % 20 != 0)))}", "en", "junk", 1) for i in range(60)] + [(100 + i, text, "en", "fine", 1) for i in range(60)]
    found = host_rules.judge_by_host(spark.createDataFrame(rows, DOCS), "source", ["doc_id"])
    assert {r.doc_id >= 100 for r in found.where("kept").collect()} == {True}
    assert found.where("base_failed").count() == 0


def test_pages_without_known_languages_or_closed_comments(spark):
    pages = spark.createDataFrame([(1, "https://a.example.uk/", "<!--" * 50_000), (2, None, None), (3, "https://b.example/", '<html lang="fr">texte')], "page_id long, url string, html string")
    none = langid.fit_languages(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string"))
    found = langid.identify_languages(pages, *none, ["page_id"])
    assert [(r.lang, r.declared_lang) for r in found.orderBy("page_id").collect()] == [(None, None), (None, None), (None, "fr")]
    texts = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr")], "doc_id long, text string, lang string")
    found = langid.identify_languages(pages, *langid.fit_languages(texts), ["page_id"]).where(F.col("page_id") == 1).first()
    assert (found.lang, found.address_lang) == ("en", "en")
