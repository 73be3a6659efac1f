"""The corpus operators on small rows, with nulls, empty texts and repeats."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from windowpeak.llm import host_rules, langid, licenses, line_dedup, mixing, near_dedup, pieces, pii, quality, topk
from windowpeak.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts], DOCS)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_personal_data_of_known_forms(spark):
    # Made-up addresses and numbers.
    text = "é me@a.example.com, 10.0.0.1 999.1.1.1, 4111 1111 1111 1111 +1 (555) 010-9999. x@y"
    found = by_id(pii.find_personal_data(documents(spark, [(1, text), (2, None), (3, ""), (4, "a" * 100_000), (4, "1@2.3")])).where("doc_id < 4").select("doc_id", pii.spans_text(F.col("known")).alias("known")))
    spans = [s.split(":") for s in found[1].known.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "me@a.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert found[2].known == found[3].known == ""


def test_personal_data_learned_from_its_wording(spark):
    # Made-up numbers: 20 known phones and one of an unknown form, all in the same wording.
    texts = [(i, f"please call me on +1 555 0100 {100 + i} today {i * 'x'}") for i in range(20)]
    texts += [(50, "please call me on 0555-01007777 today"), (51, "the total of 0555-01008888 pieces")]
    found = by_id(pii.find_personal_data(documents(spark, texts)).select("doc_id", pii.spans_text(F.col("spans")).alias("spans")))
    assert found[50].spans == "phone:18:31"
    assert found[51].spans == ""


def test_frequent_numbers_are_no_personal_data(spark):
    # Made-up numbers: in each of 32 wordings 3 of 60 values are phones, and one harmless number stands in all.
    texts = []
    for a in range(32):
        numbers = [f"+1 555 01{a:02} {100 + i}" for i in range(3)] + [f"77{a:02}{i:04}" for i in range(56)] + ["20301105"]
        texts += [f"w{chr(97 + a % 26)}{chr(97 + a // 26)} see {n} end" for n in numbers]
    found = pii.find_personal_data(documents(spark, list(enumerate(texts))))
    assert found.where(F.size("spans") > F.size("known")).count() == 0


def test_license_templates(spark):
    texts = [
        (1, "Released under the MIT License."), (2, "This fine work is licensed under the GNU General Public License, version 3."),
        (3, "licensed under the gnu big public license"), (4, None), (5, "CC BY-NC 4.0; CC BY NC"),
    ]
    found = by_id(licenses.scan_licenses(documents(spark, texts), ["doc_id"]))
    assert [found[i].labels for i in range(1, 6)] == ["mit", "gpl", "", "", "cc-by-nc"]
    assert (found[5].n_base, found[5].first_word, found[5].last_word) == (2, 0, 5)
    assert (found[2].n_base, found[2].base_labels, found[4].n_words, found[4].score) == (0, "", 0, 0.0)


def test_top_k_against_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-3, 3, 5) / 4]) for i in range(60)]
    odd = [(60, None), (61, [1.0, None]), (62, [float("nan")]), (63, [1.0]), (None, [1.0] * 5), (7, rows[7][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    good = [(i, np.floor(np.array((v + [0.0] * 5)[:5]) * 1024)) for i, v in rows + odd[3:4] + odd[5:]]
    found = {}
    for r in topk.top_k(vectors, F.col("vec_id") % 10 == 0, k=4).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q, v in good[:60:10]:
        best = sorted((-int(v @ w), i) for i, w in good if i != q)[:4]
        assert sorted(found[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert set(found) == set(range(0, 60, 10))


def test_quality_is_learned(spark):
    pick = random.Random(3)
    texts = [(i, " ".join(words(i, 40)) if i % 4 else " ".join(w + "!!" for w in words(i, pick.randint(5, 60)))) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in texts] + [(None, 1), (1, None)], "doc_id long, quality int")
    docs = documents(spark, texts + [(900, None)])
    scores = by_id(quality.score_quality(docs, quality.fit_quality(docs, labels), ["doc_id"]).withColumn("held", quality.held_out()))
    held = [(i, r.score >= quality.KEEP_FROM) for i, r in scores.items() if r.held and i < 240]
    assert len(held) > 20 and np.mean([kept == (i % 4 > 0) for i, kept in held]) > 0.95
    assert 0 <= scores[900].score <= 1


def test_quality_without_labels(spark):
    docs = documents(spark, [(1, "a text")])
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(docs, model, ["doc_id"]).first().score == 0.5


@pytest.mark.parametrize("seed", range(5))
def test_repeated_words_against_brute_force(seed):
    pick = random.Random(seed)
    text = [bytes([97 + pick.randrange(3)]) for _ in range(pick.choice([5, 30, 300]))]
    runs = [tuple(text[i : i + 8]) for i in range(len(text) - 7)]
    marked = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    assert host_rules.repeated_words(text) == len(marked)


def test_hosts_that_fail_are_dropped(spark):
    good, bad = " ".join(words(1, 30)), "too short"
    rows = [(i, good if i % 20 else bad, "en", f"good{i % 5}", 0) for i in range(200)] + [(1000 + i, bad if i else good, "en", "bad", 0) for i in range(40)]
    rows.append((5000, None, None, None, None))
    found = by_id(host_rules.judge_by_host(spark.createDataFrame(rows, DOCS), "source", ["doc_id"]))
    assert found[1].kept and not found[0].kept
    assert not found[1000].base_failed and not found[1000].kept
    assert found[5000].base_failed and found[5000].n_words == 0 and len(found) == 241


def test_near_duplicates(spark):
    base = words(5, 200)
    near, far = base[:], base[:]
    near[50] = "other"
    far[::6] = ["other"] * len(far[::6])
    texts = [(3, " ".join(base)), (4, " ".join(near) + "."), (5, " ".join(far)), (6, " ".join(base)), (7, None), (8, ""), (9, "one two"), (9, "one two")]
    found = {(r.doc_id, r.class_id, r.class_size) for r in near_dedup.duplicate_classes(documents(spark, texts)).collect()}
    assert found == {(3, 3, 3), (4, 3, 3), (6, 3, 3), (5, 5, 1), (7, 7, 2), (8, 7, 2), (9, 9, 2)}
    assert sorted(r.doc_id for r in near_dedup.keep_one_of_each(documents(spark, texts)).collect()) == [3, 5, 7, 9]


def test_near_duplicates_in_a_crowd(spark, monkeypatch):
    """Many loose copies of one text fall into the classes that comparing all
    pairs gives, also when cut into several blocks."""
    monkeypatch.setattr(near_dedup, "INDEX_SHINGLES", 3000)
    monkeypatch.setattr(near_dedup, "PROBE_SHINGLES", 1000)
    draw = random.Random(5)
    base, texts = [f"w{k}" for k in range(120)], []
    for _ in range(150):
        words = base[:]
        for _ in range(draw.randint(2, 5)):
            words[draw.randrange(120)] = draw.choice(["red", "green", "blue"])
        texts.append(words)
    parts = [{tuple(words[k : k + 5]) for k in range(116)} for words in texts]
    expected = list(range(150))
    for a in range(150):
        for b in range(a):
            if len(parts[a] & parts[b]) >= 0.8 * len(parts[a] | parts[b]) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    assert len(set(expected)) > 5
    found = near_dedup.duplicate_classes(documents(spark, [(k, " ".join(words)) for k, words in enumerate(texts)])).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(expected))


def test_page_languages(spark):
    english, german = (" ".join(words(n, 300)) for n in (1, 2))
    known = spark.createDataFrame([("en", english.replace("a", "th")), ("de", german.replace("a", "sch")), (None, "x"), ("en", None)], "lang string, text string")
    languages, model = langid.fit_languages(known)
    text = {"en": english[:300].replace("a", "th"), "de": german[:300].replace("a", "sch")}
    rows = [(i, f"https://h{i % 3}.example.com/{lang}/{i}", f'<html lang="{lang}"><script>x</script><p>{text[lang]}</p>') for i, lang in enumerate(["en", "de"] * 9)]
    rows += [(50, "https://h1.example.com/en/x", f"<html lang=en-GB>{text['de']}"), (51, None, None), (52, "https://x.example.de/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in langid.identify_languages(pages, languages, model, ["page_id"]).collect()}
    assert [found[i].lang for i in range(18)] == ["en", "de"] * 9
    assert (found[50].lang, found[50].text_lang, found[50].declared_lang, found[50].address_lang) == ("de", "de", "en", "en")
    assert found[51].text_lang is None and found[52].lang == "de" and len(found) == 21


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_encoding_restores_every_text(spark):
    texts = [(1, "Hello  world\n\n\ttabs"), (2, None), (3, "▁ marks ▁▁ and 漢字 🎉 \x00"), (4, " "), (5, "x" * 20_000)]
    vocabulary = pieces.load_vocabulary()
    encoded = pieces.encode_texts(documents(spark, texts), vocabulary, ["doc_id"])
    assert all(r.restored and r.n_tokens == len(r.token_ids) for r in encoded.collect())
    assert {r.doc_id: r.text for r in pieces.decode_texts(encoded, vocabulary, ["doc_id"]).collect()} == {i: t or "" for i, t in texts}


def test_best_segmentation_against_all_others():
    vocabulary = pieces.Vocabulary(("a", "b", "ab", "aba", "ba") + tuple(f"<{b}>" for b in range(256)), (-3.0, -3.0, -4.0, -7.5, -3.5) + (0.0,) * 256, tuple(range(5, 261)), frozenset(range(5, 261)))
    scores = dict(zip(vocabulary.pieces, vocabulary.scores, strict=True))

    def best(text):
        return max((scores[text[:k]] + best(text[k:]) for k in (1, 2, 3) if text[:k] in scores and len(text) >= k), default=0.0) if text else 0.0

    for text in ("ab", "abab", "ababab", "babaab", "aabbaba"):
        assert sum(vocabulary.scores[i] for i in pieces.Codec(vocabulary).segment(text)) == best(text)


def test_repeated_and_near_lines(spark):
    line = "the quick brown fox jumps over it"
    texts = [(1, f"{line}\nown one"), (2, f"{line}!\nown two\n\n{line}"), (3, f"x{line[1:]}\nsecond"), (4, None), (5, f"{line[:9]}{line[12:]}\nlast")]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert found == {1: texts[0][1], 2: "own two\n", 3: "second", 4: None, 5: texts[4][1]}


@pytest.mark.parametrize("max_paired", [50, 0])
def test_lines_that_change_step_by_step(spark, monkeypatch, max_paired):
    monkeypatch.setattr(line_dedup, "MAX_PAIRED", max_paired)
    ends = ["11", "12", "22", "23", "1"]
    docs = documents(spark, [(i, f"the report of the whole day {end}") for i, end in enumerate(ends)])
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == {1, 3, 4}


def test_crowded_lines_take_the_way_without_pairs(spark):
    start = "a line that starts like many others: "
    rows = [(i, f"{start}{chr(97 + i % 26) * 9}{chr(97 + i // 26) * 9}") for i in range(120)]
    rows += [(500, rows[3][1][:-1]), (501, rows[9][1][:-1] + "?")]
    docs = documents(spark, rows)
    found = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {500, 501}


BSD_3 = """Copyright (c) 2020, Made-Up Holder
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the Made-Up Holder nor the names of its contributors may be used to endorse or promote products
   derived from this software without specific prior written permission."""


def test_whole_licence_texts_and_notices(spark):
    texts = {
        1: (BSD_3, "bsd,bsd-3"),
        2: (BSD_3.replace("endorse or promote", "advertise"), "bsd"),
        3: ("Licensed under the GNU General Public License v3.0", "gpl"),
        4: ("This small tool is licensed under the terms of the GNU Lesser General Public License, version 2.1 or later", "lgpl"),
        5: ("It is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "agpl"),
        6: ("Licensed under the GNU Public License", ""),
        7: ("Distributed under the Boost Software License, Version 1.0.", "boost"),
    }
    found = by_id(licenses.scan_licenses(documents(spark, [(i, text) for i, (text, _) in texts.items()]), ["doc_id"]))
    assert {i: r.labels for i, r in found.items()} == {i: labels for i, (_, labels) in texts.items()}
    # All but the copyright line and the number of the third condition.
    assert found[1].score == pytest.approx(1 - 7 / found[1].n_words) and found[4].score == 1


def test_goals_that_contradict_each_other_are_reported(spark):
    cells = spark.createDataFrame([("a", "en", "x", 100), ("b", "de", "x", 100)], "source string, lang string, topic string, tokens long")
    goal = lambda values: spark.createDataFrame(list(values.items()), "__value string, __goal double")
    goals = {"source": goal({"a": 10.0, "b": 50.0}), "lang": goal({"en": 50.0, "de": 10.0})}
    with pytest.warns(UserWarning, match="off its goal"):
        mixing.rake(cells, goals)


def one_edit_apart(a, b):
    """Whether one character replaced, added or removed turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((at for at, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


@pytest.mark.parametrize("max_paired", [50, 0])
def test_dropped_lines_equal_a_comparison_of_all_pairs(spark, monkeypatch, max_paired):
    monkeypatch.setattr(line_dedup, "MAX_PAIRED", max_paired)
    pick = random.Random(3)
    bases = ["aé😀b" * 7, "a" * 30, "one line of a made-up text, again", "short", " "]
    def edited(line):
        for _ in range(pick.choice([0, 1, 1, 2])):
            at = pick.randrange(max(1, len(line)))
            line = line[:at] + pick.choice(["", "a", "😀", "a" + line[at : at + 1]]) + line[at + 1 :]
        return line
    texts = [(i, "\n".join(edited(pick.choice(bases)) for _ in range(4))) for i in range(40)]
    kept, expected = [], {}
    for i, text in texts:
        for place, line in enumerate(text.split("\n")):
            if not line.strip(" "):
                continue
            near = len(line) >= line_dedup.MIN_NEAR_CHARS and any(one_edit_apart(line, k) for k in kept if len(k) >= line_dedup.MIN_NEAR_CHARS)
            if near or line in kept:
                expected.setdefault(i, []).append(place)
            else:
                kept.append(line)
    docs = documents(spark, texts)
    assert {r.doc_id: r.dropped for r in line_dedup.repeated_lines(docs).collect()} == expected
    left = {i: "\n".join(line for at, line in enumerate(text.split("\n")) if at not in expected.get(i, [])) for i, text in texts}
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == left


def test_long_lines_that_crowd_an_entry(spark):
    """Texts without line breaks: 60 lines of 50,000 characters, alike in their
    second half, and one of them again with a character less."""
    end = " ".join(words(1, 5000))[:25_000]
    texts = [(i, " ".join(words(i + 2, 6000))[:25_000] + end) for i in range(60)]
    texts.append((99, texts[7][1][:300] + texts[7][1][301:]))
    assert [r.doc_id for r in line_dedup.repeated_lines(documents(spark, texts)).collect()] == [99]


def test_mix_reaches_its_targets(spark):
    rows = [(i, "a" if i % 3 else "b", "en" if i % 5 else "de", "x", 10) for i in range(4000)] + [(9999, None, "en", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, tokens long")
    share = lambda column, values: spark.createDataFrame(list(values.items()), f"{column} string, target double")
    mixed = mixing.mix(docs, {"source": share("source", {"a": 0.5, "b": 0.5}), "lang": share("lang", {"en": 0.5, "de": 0.5}), "topic": share("topic", {"x": 1.0})})
    expected = {r.source: r.tokens for r in mixed.groupBy("source").agg(F.sum(F.col("tokens") * F.col("rate")).alias("tokens")).collect()}
    assert expected["a"] == pytest.approx(expected["b"], rel=0.01) and mixed.count() == 4001
    kept = mixed.where("kept").groupBy("lang").count().collect()
    assert abs(kept[0]["count"] - kept[1]["count"]) < 0.2 * kept[0]["count"]


def test_a_tiny_source_does_not_thin_out_the_rest(spark):
    rows = [(i, f"s{i % 3}", "en" if i % 5 else "de", "x", 100) for i in range(3000)]
    schema = "doc_id long, source string, lang string, topic string, tokens long"
    kept = lambda more: mixing.mix(spark.createDataFrame(rows + more, schema)).where("doc_id < 3000").agg(F.avg("rate")).first()[0]
    tiny = [(5000, "new", "xx", "x", 30)]
    assert kept(tiny) == pytest.approx(kept([]), rel=0.03)
    mixed = mixing.mix(spark.createDataFrame(rows + tiny, schema), budget=150_000)
    assert mixed.where("doc_id = 5000").first()["rate"] == pytest.approx(1.0)
    assert mixed.agg(F.sum(F.col("tokens") * F.col("rate"))).first()[0] == pytest.approx(150_000, rel=0.01)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    for found in (
        pii.find_personal_data(docs), licenses.scan_licenses(docs, ["doc_id"]), host_rules.judge_by_host(docs, "source", ["doc_id"]),
        near_dedup.duplicate_classes(docs), near_dedup.keep_one_of_each(docs), line_dedup.drop_repeated_lines(docs),
        mixing.mix(docs.withColumns({"topic": F.lit("x"), "tokens": F.lit(1).cast("long")})),
        topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") == 0),
    ):
        assert found.count() == 0
