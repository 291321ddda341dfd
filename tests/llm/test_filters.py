"""Toxicity, benchmark leaks, licences, personal data and page addresses."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import decontamination, license_scan, personal_data, queries, toxicity, url_filter
from tests.llm.conftest import CHANGED, QUESTION


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else sum(map(int, str(2 * d)))
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m)]


def test_random_texts_have_the_spans_of_the_plain_patterns():
    rng = random.Random(4)
    for alphabet in ("ab.@-_ ", "0125. ", "0123456789 -", "+0123456789 ().-", "a1@.+ \u00e9-"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(45)))
            assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_zeros_before_an_address_part():
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"1.2.3.{zeros} 1.2.3.{zeros}256") == [("ip", 0, 5006)]


def test_personal_data_of_no_rows_and_of_null_and_repeated_ids(spark, no_docs, no_ids):
    assert personal_data.find_personal_data(no_docs).collect() == []
    assert sorted(str(r[0]) for r in personal_data.find_personal_data(no_ids).collect()) == ["3", "7", "7", "7", "None", "None"]


def test_personal_data_keeps_base_spans_and_adds_others(spark, odd_folder, odd_rows):
    got = {r.doc_id: r for r in queries.document_personal_data(spark, odd_folder).collect()}
    assert len(got) == len(odd_rows)
    for i, text in odd_rows:
        if len(text or "") > 10_000:
            continue
        base = plain_spans(text or "")
        written = [f"{kind}:{a}:{b}" for kind, a, b in base]
        assert got[i].base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [got[i][f"n_{kind}"] for kind in personal_data.KINDS] == [sum(k == kind for k, _, _ in base) for kind in personal_data.KINDS]
        assert set(written) <= set(got[i].spans.split(","))
    text = "reach us on (017) 555-7713 today"
    assert [s[:3] for s in personal_data.find_spans([text], personal_data.default_model())[0]] == [("phone", 12, 26)]


def test_numbers_beside_matched_values_are_found():
    """Made-up contact lines with one space between all values."""
    for before, number, after in (("", "(826) 555-4081", " 190.137.223.204"), ("jo@x.com ", "555-010-7713", ""), ("10.0.0.25 ", "(826) 555-4081", " jo@x.com")):
        spans = personal_data.find_spans([before + number + after], personal_data.default_model())[0]
        assert ("phone", len(before), len(before + number), False) in spans
        assert len(spans) == 1 + bool(before) + bool(after)


def test_toxicity_on_held_out_documents(spark, data_root):
    """Three thousand labelled texts teach most of the words that mark a text, but not all."""
    folder = f"{data_root}/sf0.1"
    scored = queries.document_toxicity(spark, folder).join(queries.table(spark, folder, "labels"), "doc_id").where("held_out AND toxic IS NOT NULL")
    hits = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    right, missed, wrong = hits.get((1, 1), 0), hits.get((1, 0), 0), hits.get((0, 1), 0)
    assert right / (right + missed) > 0.75
    assert right / (right + wrong) > 0.9


def test_toxicity_of_odd_rows(spark, odd_folder, odd_rows, no_docs, no_ids):
    rows = queries.document_toxicity(spark, odd_folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in odd_rows)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    untaught = toxicity.train(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(no_ids, untaught).count() == 6
    assert toxicity.score(no_docs, untaught).collect() == []


def test_pairs_of_terms_can_count_for_more_than_their_sum():
    """Either made-up word alone lowers the score and both together don't, which no sum of single weights can say."""
    texts, labels = [b"zorp", b"blick", b"zorp blick", b"calm"], [0.0, 0.0, 1.0, 1.0]
    often = [100, 100, 400, 100]
    numbers, begins = toxicity.term_lists([t for t, n in zip(texts, often) for _ in range(n)])
    model = toxicity.FactorizationMachine.fit(numbers, begins, np.repeat(labels, often), most_docs=1.0)
    assert (model.score(*toxicity.term_lists(texts)) > 0.5).tolist() == [False, False, True, True]


def test_benchmark_questions_are_found_as_they_are_and_changed(spark, odd_folder, odd_rows):
    found = {(r.doc_id, r.item_id): r.changed_values for r in queries.benchmark_leaks(spark, odd_folder).collect()}
    place = {text: i for i, text in odd_rows}
    changed = next(i for i, text in odd_rows if text and CHANGED in text)
    assert set(found) == {(place[QUESTION], "q1"), (changed, "q1")}
    assert found[place[QUESTION], "q1"] == 0 and found[changed, "q1"] > 0


def test_one_value_replaced_by_two_is_not_the_same_question():
    item = b"the tank holds 40 litres and then 40 litres more flow into the tank by noon"
    assert decontamination.compare(item.replace(b"40", b"55"), item)[2]
    assert not decontamination.compare(item.replace(b"40", b"55", 1), item)[2]


def test_benchmark_items_of_all_kinds_are_found_as_they_are(spark):
    """Made-up items: many numbers in a row, a first word that looks like a name after a label, few words, no spaces."""
    items = [
        "What is the median of the numbers 3, 8, 12, 15, 21, 30 and 44 in this list?", "What is the capital of France?",
        "Who wrote Faust?", "\u6cd5\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc\uff1f", "\u9996\u90fd\uff1f",
    ]
    docs = [(k, f"{before}{item} More text.") for k, item in enumerate(items) for before in ("", "Q: ", "Some text. Question: ")]
    docs += [(9, "Paris is the capital of France."), (9, "Who wrote it?"), (9, "3, 8, 12, 15, 21, 30 and 44")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = spark.createDataFrame([(10 * n + k, text) for n, (k, text) in enumerate(docs)], "doc_id long, text string")
    found = decontamination.find_contamination(texts, benchmark).collect()
    want = {(10 * n + k, k) for n, (k, _) in enumerate(docs) if k < 9}
    want |= {(10 * n + k, 4) for n, (k, text) in enumerate(docs) if items[4][:2] in text}
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all(r.changed_values == 0 for r in found)


def test_values_in_a_row_keep_their_places():
    item = b"Sort the numbers 3, 8, 3, 15, 21, 30 and 44 in this list by size for me."
    assert decontamination.compare(item.replace(b"the", b"all the"), item)[1:] == (0, True)
    assert decontamination.compare(item.replace(b"3,", b"5,").replace(b"44", b"45"), item)[1:] == (2, True)
    assert not decontamination.compare(item.replace(b"3,", b"5,", 1), item)[2]


def test_benchmark_search_over_empty_tables(spark, no_docs, no_ids):
    no_items = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_contamination(no_docs, no_items).collect() == []
    assert decontamination.find_contamination(no_ids, no_items).collect() == []


def test_licences_of_odd_rows(spark, odd_folder, odd_rows, no_docs, no_ids):
    found = [(r.doc_id, r.license) for r in queries.document_licenses(spark, odd_folder).collect()]
    assert found == [(next(i for i, text in odd_rows if text and "Apache License" in text), "Apache-2.0")]
    notices = license_scan.default_notices(spark)
    assert license_scan.scan_licenses(no_docs, notices).collect() == []
    assert license_scan.scan_licenses(no_ids, notices).collect() == []


def test_every_notice_is_found_wherever_it_stands(spark):
    rows = [(100 * k + at, license_scan.NOTICES[k][0], "pad " * at + license_scan.NOTICES[k][1] + " tail" * 9) for k in range(len(license_scan.NOTICES)) for at in range(9)]
    docs = spark.createDataFrame([(i, text) for i, _, text in rows], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs, license_scan.default_notices(spark)).collect()}
    assert {(i, name) for i, name, _ in rows} <= found


HEADERS = {
    "GPL-2.0": """# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU General Public License
# as published by the Free Software Foundation; either version 2
# of the License, or (at your option) any later version.""",
    "LGPL-3.0": """ * This library is free software: you can redistribute it and/or modify it under the terms of
 * the GNU Lesser General Public License as published by the Free Software Foundation, either
 * version 3 of the License, or (at your option) any later version.""",
    "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "CC-BY-SA-4.0": "This page is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.""",
}


def test_standard_headers_alone_and_together(spark):
    gpl3 = HEADERS["GPL-2.0"].replace("version 2", "version 3")
    texts = [*HEADERS.values(), gpl3, HEADERS["GPL-2.0"] + " more words " + gpl3, HEADERS["ISC"] + "\n\n" + HEADERS["LGPL-3.0"], "free software for any purpose " * 40]
    expected = [{name} for name in HEADERS] + [{"GPL-3.0"}, {"GPL-2.0", "GPL-3.0"}, {"ISC", "LGPL-3.0"}, set()]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, license string")
    found = license_scan.scan_licenses(docs, license_scan.default_notices(spark)).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(texts))] == expected


URLS = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/a?b#c", "https://example.com/en/x", "https://example.com/en", "https://a.example.com/en/",
    "https://notexample.com/en/x", "https://shop.net/es/1", "https://shop.net/fr/1", "https://shop.net/de/1", "https://net/es/", "x://y://z/a",
    "https://host.org?x=/en/", "https://host.org#a/b", "https://h.org/a\nb/c", "https://EXAMPLE.com/EN/x", "https://\u00c4.com/a", "https://com/",
]


def plain_verdict(url: str | None) -> tuple[str, str, str | None, str | None]:
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", "", None, None
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [
        (rule, verdict) for verdict, rule in queries.URL_RULES
        if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0])) and path.startswith("/" + rule.partition("/")[2])
    ]
    return host, path, *max(fits, key=lambda f: len(f[0]), default=(None, None))


def test_page_verdicts_equal_plain_rules(spark, tmp_path):
    rows = [(i, url, "html", "x", 1) for i, url in enumerate(URLS * 2)]
    spark.createDataFrame(rows, "page_id long, url string, html string, host string, template int").write.parquet(f"{tmp_path}/pages.parquet")
    got = queries.page_verdicts(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = plain_verdict(rows[r.page_id][1])
        assert (r.host, r.path, r.rule) == (host, path, rule), rows[r.page_id]
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_pages_like_blocked_ones_are_blocked(spark):
    rows = [(i, f"https://a.org/{'bad' if i % 2 else 'good'}/{i}/{'x' if i < 80 else 'y'}") for i in range(100)]
    rules = [("block", f"a.org/bad/{i}/x") for i in range(1, 80, 2)] + [("allow", f"a.org/good/{i}/x") for i in range(0, 80, 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = url_filter.judge_urls(pages, rules, levels=2).where("rule IS NULL").collect()
    assert len(got) == 20
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in got)


@pytest.mark.parametrize(("blocked", "verdict"), [(0, "allow"), (2, "allow"), (3, "block")])
def test_a_branch_without_rules_follows_its_siblings(spark, blocked, verdict):
    sections = ["ads", "bets", "casino", "new"]
    rows = [(i, f"https://a.org/shop/{sections[i % 4]}/{i}") for i in range(80)]
    rows += [(100 + i, f"https://a.org/blog/{s}/{i}") for i in range(5) for s in ("art", "news")]
    rules = [("block", f"a.org/shop/{s}/") for s in sections[:blocked]] + [("allow", "a.org/blog/art/")]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule IS NULL").collect()
    assert {r.verdict for r in got if "/shop/new/" in r.path} == {verdict}
    assert {r.verdict for r in got if "/blog/" in r.path} == {"allow"}


def test_a_very_long_address(spark):
    rows = [(1, "https://" + "h" * 100_000 + "/" + "a/" * 100_000), (2, "https://shop.net/es/" + "x" * 1_000_000)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), queries.URL_RULES).collect()
    assert {r.page_id: (len(r.host), len(r.path), r.verdict) for r in got} == {1: (100_000, 200_001, "allow"), 2: (8, 1_000_004, "block")}


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "https://a.org/x"), (1, "https://a.org/x"), (1, "https://a.org/x")]])
def test_pages_without_rows_or_ids(spark, rows):
    assert url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), queries.URL_RULES).count() == len(rows)


def test_a_long_id_leaves_the_worker_once_for_all_windows(spark, monkeypatch):
    made, real = [], decontamination.map_slices
    monkeypatch.setattr(decontamination, "map_slices", lambda df, column, fn, schema: made.append(fn) or real(df, column, fn, schema))
    row = ("x" * 10_000, " ".join(f"word{i}" for i in range(300)).encode())
    found = decontamination._text_windows(spark.createDataFrame([row], "id string, text binary"), [5])
    sent = made[0](pa.RecordBatch.from_arrays([pa.array([row[0]]), pa.array([row[1]])], names=["id", "text"]))
    assert sum(column.nbytes for column in sent) < 20_000
    assert found.count() == 296
