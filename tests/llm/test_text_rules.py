"""Quality rules, decontamination, URL rules and licences against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from vaultline.llm import decontaminate, licenses, quality_rules, url_rules

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rule_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i : i + 5])].append(i)
    repeated = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(5)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated))


def test_rule_metrics_equal_plain_python(documents, odd_texts):
    texts = odd_texts + [prose(3, 12) + "\n" + prose(3, 12), "the same five words here " * 9, "a # b | c", "x y z w v " + "u x y z w v"]
    rows = quality_rules.measure(documents(texts)).select("row.doc_id", *quality_rules.METRICS).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: rule_metrics(t) for i, t in enumerate(texts)}


def test_host_record_decides_for_large_hosts_only(spark):
    hosts = [("farm", i >= 5) for i in range(100)] + [("tiny", True)] + [("fair", i < 5) for i in range(200)] + [(None, False)]
    rows = [(i, h, bad, 0, 100) for i, (h, bad) in enumerate(hosts)]
    measured = spark.createDataFrame(rows, "id int, site string, base_failed boolean, n_symbols int, n_words int")
    kept = Counter((r["site"], r["kept"]) for r in quality_rules.judge(measured, F.col("site")).collect())
    assert kept == {("farm", False): 100, ("tiny", False): 1, ("fair", True): 195, ("fair", False): 5, (None, True): 1}


def test_many_tiny_hosts_do_not_weaken_the_prior(spark):
    # few documents fail, wherever they are from, but all of one host are full of symbols
    hosts = [(f"h{i % 1000}", i // 1000 == i % 10 and i % 3 > 0) for i in range(3000)] + [("noisy", None)] * 400
    rows = [(h, bool(bad), 50 if bad is None else 0, 100) for h, bad in hosts]
    measured = spark.createDataFrame(rows, "site string, base_failed boolean, n_symbols int, n_words int")
    rates = {r["host"]: r["failure_rate"] for r in quality_rules.host_rates(measured, F.col("site")).collect()}
    assert rates["noisy"] > 0.5 and max(r for h, r in rates.items() if h[0] == "h") < 0.5


def test_empty_table_has_no_verdicts(documents):
    assert quality_rules.judge(quality_rules.measure(documents([])), F.col("row.source")).count() == 0


def benchmark_hits(text, items):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words, hit, found = re.findall(pattern, (text or "").translate(LOWER)), set(), set()
    for item, body in items:
        theirs = re.findall(pattern, (body or "").translate(LOWER))
        k = min(13, len(theirs))
        for window in {tuple(theirs[i : i + k]) for i in range(len(theirs) - k + 1)} if k else ():
            for i in range(len(words) - k + 1):
                if tuple(words[i : i + k]) == window:
                    hit.update(range(i, i + k))
                    found.add(item)
    return len(words), sorted(hit), found


def test_benchmark_hits_equal_plain_python(spark, documents, odd_texts):
    items = [(1, prose(10, 20)), (2, prose(11, 13)), (3, "Two Words"), (4, None), (5, "..."), (6, prose(10, 20)), (None, "lone item")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    texts = odd_texts + [prose(12, 40) + ", " + prose(10, 20).upper(), "x two, words y " * 3, "lone item", prose(11, 12)]
    rows = decontaminate.find_benchmark_passages(documents(texts), table).collect()
    want = {i: benchmark_hits(t, items) for i, t in enumerate(texts)}
    assert {r["row"]["doc_id"]: (r["n_words"], r["hit_words"], set(r["items"] or ())) for r in rows} == {
        i: (n, hit, found - {None}) for i, (n, hit, found) in want.items()
    }
    assert all(r["contaminated"] == (bool(r["hit_words"]) and 20 * len(r["hit_words"]) >= r["n_words"]) for r in rows)


def test_no_benchmark_hits_nothing(spark, documents):
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert [r["contaminated"] for r in decontaminate.find_benchmark_passages(documents(["some words"]), empty).collect()] == [False]


def test_hit_words_are_cut_with_what_follows_them(spark):
    rows = [("(One) two, THREE four.", [1, 2]), ("One two", [0]), ("One two", []), (None, [])]
    cut = spark.createDataFrame(rows, "text string, at array<int>").select(decontaminate.without_hit_words(F.col("text"), F.col("at")))
    assert [r[0] for r in cut.collect()] == ["(One) four.", "two", "One two", None]


def test_cutting_equals_a_walk_over_the_words(spark):
    text = " ".join(f"w{i}," for i in range(30_000))
    hits = [i for i in range(30_000) if i % 7 < 3 or i > 29_990]
    cut = spark.createDataFrame([(text, hits), ("-" + text, hits)], "text string, at array<int>").select(
        decontaminate.without_hit_words(F.col("text"), F.col("at"))
    )
    kept = "".join(f"w{i}, " for i in range(30_000) if i not in set(hits))
    assert [r[0] for r in cut.collect()] == [kept, "-" + kept]


def test_url_rules(spark):
    urls = {
        "http://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/1?q=/": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "https://a.net/EN/#x": ("a.net", "/EN/", None, "allow"),
        "http://com": ("com", "", None, "allow"),
        "http://best-casino.org/": ("best-casino.org", "/", None, "block"),
        "http://casinos.org/": ("casinos.org", "/", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u, "x") for u in urls] + [("https://a.net/es/", "x")], "url string, host string")
    rows = url_rules.judge_urls(table).collect()
    assert len(rows) == len(urls) + 1
    assert {r["row"]["url"]: tuple(r)[1:] for r in rows} == urls


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    # Notices made up for the test.
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("a/b/COPYING", "intro\nThis work is licensed under the GNU General Public License, version 3.\nend"),
        ("a/b/c/x.txt", "plain"),
        ("a/y.txt", None),
        ("a/b/own.txt", "Licensed under CC BY-NC 4.0."),
        ("a/b/vague.txt", "ask for permission to enter"),
        (None, ""),
        ("a/b/NOTICE", "Parts are released under the MIT License."),
        ("a/b/license.py", "# Released under the MIT License."),
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: tuple(r)[1:] for r in rows} == {
        "LICENSE": ("MIT", "own", None),
        "a/b/COPYING": ("GPL-3.0", "own", None),
        "a/b/c/x.txt": ("GPL-3.0", "inherited", "a/b/"),
        "a/y.txt": ("MIT", "inherited", ""),
        "a/b/own.txt": ("CC-BY-NC-4.0", "own", None),
        "a/b/vague.txt": ("GPL-3.0", "inherited", "a/b/"),
        None: (None, None, None),
        "a/b/NOTICE": ("MIT", "own", None),
        "a/b/license.py": ("MIT", "own", None),
    }


def test_full_licence_texts_headers_and_tags_are_recognised(spark):
    # Files made up for the test, around customary licence wording.
    full = dict(licenses.license_templates()[len(licenses.NOTICES) :])
    gpl = """/*
 * Lomi, a program that sorts kalo.
 * Copyright (C) 2019 Ren Tusa
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }
"""
    bsd = "\n".join(f"# {line}".rstrip() for line in full["BSD-2-Clause"].replace("<copyright holder>", "Ren Tusa").split("\n"))
    files = [(f"{name}/LICENSE", text.replace("<year>", "2020")) for name, text in full.items()]
    files += [(f"{name}/src/a.c", "int a;") for name in full]
    files += [
        ("MIT/gpl.c", gpl),
        ("MIT/bsd.py", bsd + "\n\nimport os\n"),
        ("MIT/tag.c", "// SPDX-License-Identifier: GPL-2.0-or-later\nint a;"),
        ("MIT/both.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0"),
        ("MIT/own/LICENSE.txt", "Ask Ren Tusa before you use any of this."),
        ("MIT/own/deep/a.c", "int a;"),
        ("MIT/tools/license.py", "print(1)"),
    ]
    found = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {f"{name}/{file}": name for name in full for file in ("LICENSE", "src/a.c")} | {
        "MIT/gpl.c": "GPL-2.0",
        "MIT/bsd.py": "BSD-2-Clause",
        "MIT/tag.c": "GPL-2.0",
        "MIT/both.rs": "MIT OR Apache-2.0",
        "MIT/own/LICENSE.txt": "unknown",
        "MIT/own/deep/a.c": "unknown",
        "MIT/tools/license.py": "MIT",
    }
