"""Operators over documents, on small made-up rows: nulls, empty texts, ties, repeated rows and extra columns."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest

from wardflow.llm import contamination, language_id, license_scan, mixing, near_duplicates, quality_classifier, quality_rules, token_files

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, size int, target string, kept string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioubdklmnrst") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    long = prose(1, 400)
    edited = long.replace(long.split()[200], "other", 1)
    texts = [long, long, edited, None, "", " \n\t ", "one two", "one two", prose(2, 90) + "\n" + "same line here now ok\n" * 30, "###$ " * 40, prose(3, 5000), "1 2 3 4 5 6 7 8 9 10 11",
             "Released under the MIT License.\n" + prose(4, 60), prose(5, 50) + " " + prose(99, 20) + " " + prose(6, 50), "ÉTÉ À la plage\x1c | là"]
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "é"][i % 4], 0, "x", 1, "y", "z") for i, t in enumerate(texts)]
    return [*rows, rows[10], (None, prose(7, 30), "en", "a", 0, "x", 1, "y", "z")]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_counts_match_a_plain_count(docs, corpus, nothing):
    def plain(text):
        text = text or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed

    got = Counter((r.doc_id, *r[1:7]) for r in quality_rules.quality_verdicts(docs).collect())
    assert got == Counter((r[0], *plain(r[1])) for r in corpus)
    assert quality_rules.quality_verdicts(nothing).count() == 0
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and 0 in {r.doc_id for r in kept.collect()}


def test_sources_meet_their_targets(docs, corpus, nothing):
    rows = mixing.words_taken(mixing.mix(docs)).collect()
    assert len(rows) == len(corpus)
    total, taken = sum(r.size for r in rows), Counter()
    for r in rows:
        assert r.size == len(WORDS.findall(next(c[1] for c in corpus if c[0] == r.doc_id) or "")) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
    targets = {r.source: r.target for r in rows}
    assert math.isclose(sum(targets.values()), total)
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert mixing.mix(nothing).count() == 0 and mixing.repeat_documents(docs).columns == docs.columns


def test_near_copies_share_a_group(spark, docs, nothing):
    groups = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [groups[i].group_id for i in (0, 1, 2, 3, 4, 5, 6, 7)] == [0, 0, 0, 3, 4, 5, 6, 6] and groups[2].n_links == 1
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14]
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = []
    for base in range(12):
        words = prose(base, 120).split()
        for copy in range(8):
            r = random.Random(base * 100 + copy)
            rows.append((len(rows), " ".join("zz%d" % r.random().__hash__() if r.random() < 0.004 * copy else w for w in words)))
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in rows for w in [t.split()]}
    head = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if head[a] != head[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((head[a], head[b]))
            head = {i: low if h == high else h for i, h in head.items()}
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == head


def test_links_equal_a_comparison_of_all_pairs(spark):
    # made-up variants of one text, more than one block of them, and a small group of another
    rows = []
    for base, copies in ((50, 300), (51, 5)):
        words = prose(base, 90).split()
        for copy in range(copies):
            places = random.Random(copy).sample(range(90), 1 + copy % 3)
            rows.append((len(rows), " ".join(f"edit{copy}" if i in places else w for i, w in enumerate(words))))
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in rows for w in [t.split()]}
    links = Counter(i for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for i in (a, b))
    got = {r.doc_id: r.n_links for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: links[i] for i in sets} and max(got.values()) > 100


def test_items_are_found_inside_documents(spark, docs, nothing):
    items = spark.createDataFrame([(1, prose(99, 20).upper()), (2, prose(98, 20)), (3, None), (4, "one two"), (None, "x")], "item_id long, text string")
    assert [tuple(r) for r in contamination.contained_items(docs, items).collect()] == [(13, 1, 1.0)]
    clean = contamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 1
    assert contamination.contained_items(nothing, items).count() == contamination.contained_items(docs, items.limit(0)).count() == 0


def test_token_files_hold_the_tokenizer_s_ids(docs, corpus, nothing):
    from tokenizers import Tokenizer
    tokenizer, start, expected = Tokenizer.from_str(token_files.tokenizer_text()), 0, []
    for doc_id, text in sorted(((r[0], r[1] or "") for r in corpus), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert sorted(map(tuple, token_files.encode_documents(docs).collect()), key=lambda r: r[1]) == expected
    assert token_files.encode_documents(nothing).count() == 0


def test_licences(docs, nothing):
    assert [tuple(r) for r in license_scan.find_licenses(docs).collect()] == [(12, "MIT", 1.0, 1)]
    assert license_scan.find_licenses(nothing).count() == 0


def test_licences_inside_other_text(spark):
    # made-up files that hold common notices
    wording = {name: text for name, text in license_scan.TEMPLATES}
    mit = max((text for name, text in license_scan.TEMPLATES if name == "MIT"), key=len).split()
    comment = "/*\n * Copyright 2024 Jane Doe\n *\n" + "".join(f" * {' '.join(mit[i : i + 9])}\n *\n" for i in range(0, len(mit), 9)) + " */\n" + prose(60, 300)
    texts = ["Copyright 2024 Jane Doe. Released under the MIT License.", comment, prose(61, 40) + " " + wording["GPL-2.0-or-later"] + " " + prose(62, 40),
             "See below. " + wording["CC-BY-SA-4.0"] + " Thanks.", prose(63, 200)]
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(0, "MIT", 1.0, 1), (1, "MIT", 1.0, 1), (2, "GPL-2.0-or-later", 1.0, 1), (3, "CC-BY-SA-4.0", 1.0, 1)]


def test_licences_of_similar_wording(spark):
    # made-up files with the wording of real licences
    wording = {name: text for name, text in license_scan.TEMPLATES}
    start = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n"
    first = "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n\n"
    second = "2. Redistributions in binary form must reproduce the above copyright notice,\nthis list of conditions and the following disclaimer in the documentation\nand/or other materials provided with the distribution.\n\n"
    third = f"3. {wording['BSD-3-Clause']}\n\n"
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"\nAND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY ARE DISCLAIMED.'
    texts = [start + first + second + end, start + first + second + third + end, wording["LGPL-2.0-or-later"], wording["LGPL-2.1-or-later"].replace("; either", ";\neither"), wording["GPL-3.0-or-later"],
             "This project is not licensed under the terms of the MIT license.", "It is not released under the MIT License.", "This work is licensed under the GNU General Public License, version 4."]
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == [(0, "BSD-2-Clause"), (1, "BSD-3-Clause"), (2, "LGPL-2.0-or-later"), (3, "LGPL-2.1-or-later"), (4, "GPL-3.0-or-later")]


def test_quality_limits_follow_a_plain_count(spark):
    r = random.Random(8)
    rows = [(i, " ".join(r.choice("aeiouklmnst") * r.randint(2, 9 if i % 9 else 90) for _ in range(40)), "en", "ab"[i % 2]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    verdicts = sorted(map(tuple, quality_rules.quality_verdicts(docs).collect()))
    assert verdicts == sorted(map(tuple, quality_rules.quality_verdicts(docs.repartition(7)).collect()))
    means = {i: sum(map(len, t.split())) / 40 for i, t, _, _ in rows}
    for source in (0, 1):
        own = sorted(m for i, m in means.items() if i % 2 == source)
        q1, q2, q3 = (own[math.ceil(p * len(own)) - 1] for p in (0.25, 0.5, 0.75))
        room = quality_rules.SPREADS * max(q3 - q1, 1.0)
        for i, kept in ((v[0], v[7]) for v in verdicts if v[0] % 2 == source):
            gap = abs(means[i] - q2) - room
            assert kept == (gap < 0) or abs(gap) < 0.6


def test_languages(spark, nothing):
    # made-up languages with letters of their own
    make = lambda lang, seed: prose(seed, 40).translate(str.maketrans("aeiou", "xyzqw")) if lang == "b" else prose(seed, 40)
    rows = [(i, make("ab"[i % 2], i), "ab"[i % 2]) for i in range(40)]
    learned = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(0, make("a", 77)), (1, make("b", 78)), (2, None), (3, "12 !"), (4, ""), (5, make("a", 79) + " " + make("b", 80))]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), learned).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["a", "b", "und", "und", "und"] and sorted(got[5].languages) == ["a", "b"]
    assert language_id.identify(nothing, language_id.learn(nothing)).count() == 0


def test_quality_scores_follow_the_labels(spark, docs):
    good, bad = [(i, prose(i, 60), "en", "a") for i in range(60)], [(i, prose(i, 60).upper() + "!!", "en", "a") for i in range(60, 120)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    scores = {r.doc_id: r.kept for r in quality_classifier.classify_quality(spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string"), labels).collect()}
    assert sum(scores[i] == (i < 60) for i in range(1, 120, 2)) >= 57
    assert quality_classifier.classify_quality(docs, labels.limit(0)).count() == docs.count()
