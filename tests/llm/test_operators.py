"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, credentials, urls and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelgrid.functions.graphs import connected_components
from reelgrid.llm import (bpe, embedding_dups, language, licenses, line_dedup, ngram_join, packing, queries,
                          secret_scan, top_k, url_filter)
from reelgrid.llm.arrow_text import text_segments
from reelgrid.llm.row_keys import keyed_rows

DOCS = "doc_id long, text string, kind string, secrets int"  # the last two only clash with inner names


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "k", 1) for i, t in rows], DOCS)


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z]+") == [{frozenset({"aki", "kia"})}]
    assert secret_scan.trigram_query("[0-9a-f]+") == []
    assert secret_scan.trigram_query("(foo|bars)x*end") == [
        {frozenset({"foo"}), frozenset({"bar", "ars"})}, {frozenset({"end"})}]


def test_secrets_equal_a_full_search(spark):
    random.seed(1)
    bits = ["token = ", "TOKEN:", "api_key=", "AKIA", "ABCDEFGH12345678", "deadbeef" * 3, "é", "secret:abc", " ", "\n", "\"", "ghp_" + "a" * 36]
    rows = [(i, "".join(random.choices(bits, k=random.randint(0, 12)))) for i in range(200)] + [(900, None), (901, ""), (902, "x" * 300_000 + "AKIA" + "Q" * 16)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(docs(spark, rows)).collect()}
    for i, text in rows:
        want = sorted((m.start(), k, m.end()) for k, r in enumerate(secret_scan.RULES)
                      for m in re.finditer(r.pattern, text or "", r.flags) if m.end(r.group) - m.start(r.group) >= r.min_length)
        assert got[i] == [(secret_scan.RULES[k].kind, a, b) for a, k, b in want]
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs(spark, rows)).collect()}
    assert clean[900] is None and clean[902] == "x" * 300_000 + "[SECRET]"


def test_languages_on_held_out_documents(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    result = queries.identify_languages(spark, sf001).join(table.select("doc_id", "lang"), "doc_id").where("held_out")
    assert result.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    model = language.train(table)
    odd = language.identify(docs(spark, [(1, None), (2, ""), (3, "12 !"), (4, "12 !")]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    unlearned = language.train(table.where("false"))
    assert [r.lang_pred for r in language.identify(docs(spark, [(1, "abc")]), unlearned).collect()] == ["und"]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(150, 6)) / 4, 2).tolist()  # rounding makes ties
    rows = list(enumerate(x)) + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6)]
    v = top_k.quantise(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = top_k.top_k(v.where("id % 10 = 0"), v, k=7).orderBy("query_id", "rank").collect()
    q = np.floor(np.array(x) * 64).astype(int)
    want = [(i, r + 1, j, int(q[i] @ q[j])) for i in range(0, 150, 10)
            for r, j in enumerate(sorted((j for j in range(150) if j != i), key=lambda j: (-(q[i] @ q[j]), j))[:7])]
    assert [tuple(r) for r in got] == want
    assert top_k.top_k(v.limit(0), v.limit(0)).count() == 0


def test_url_verdicts(spark):
    rules = spark.createDataFrame(list(queries.URL_RULES), "verdict string, host string, path string")
    want = {"http://a.com/x": ("com/", "allow"), "http://Example.COM/en/1?q": ("example.com/en/", "block"),
            "http://www.example.com/en/": ("www.example.com/en/", "allow"), "http://x.net/es/#t": ("net/es/", "block"),
            "http://x.net/en/": (None, "allow"), "http://a.com": (None, "allow"), "nothing": (None, "allow"), None: (None, "allow"),
            "http://badexample.com/en/": ("com/", "allow")}
    pages = spark.createDataFrame(list(enumerate(want)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(want.values()))
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("h1"), F.xxhash64(F.lit(1), "id").alias("h2"), "id")
    listed = keys.where("id % 7 = 0")
    cascade = url_filter.build_cascade(listed.drop("id"), keys.where("id % 7 != 0").drop("id"))
    frame = keys.toPandas()
    assert (cascade.contains(frame["h1"].to_numpy(), frame["h2"].to_numpy()) == (frame["id"] % 7 == 0)).all()
    assert len(cascade.levels) > 1


def _components(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 51)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 51: 50}


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 16))
    x = base[rng.integers(0, 12, 60)] + rng.normal(size=(60, 16)) * rng.choice([0, .2, .35], (60, 1))
    rows = list(enumerate(x.tolist())) + [(900, None), (901, [0.0] * 16), (902, [float("inf")] * 16)]
    got = {r.vec_id: r for r in embedding_dups.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (u @ u.T >= 0.9) & ~np.eye(60, dtype=bool)
    root = _components(60, lambda a, b: near[a, b])
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in range(60)] == [
        (near[i].sum(), root[i], root[i] == i) for i in range(60)]
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in (900, 901, 902))


def test_document_groups_equal_brute_force(spark):
    random.seed(5)
    bases = [[random.choice("abcdefghijklmnop") * random.randint(1, 3) for _ in range(n)] for n in (2, 9, 30, 90)]
    rows = []
    for i in range(120):
        words = list(random.choice(bases))
        for _ in range(random.choice([0, 1, 2, 4])):
            words[random.randrange(len(words))] = random.choice("XYZ")
        rows.append((i, " ".join(words)))
    sets = []
    for _, text in rows:
        w = text.lower().split()
        sets.append({tuple(w[k:k + 4]) for k in range(len(w) - 3)} or {tuple(w)})
    root = _components(120, lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    table = docs(spark, rows + [(900, None), (901, ""), (902, " \n")])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.jaccard_components(table, 4, 85).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(120)} | {i: (0, i) for i in (900, 901, 902)}


@pytest.fixture(scope="module")
def mixed_texts():
    random.seed(6)
    bits = ["a", "the", "ing", " ", "  ", "\n", "'s", "é", "=", "1", "日本", "\x1c", "　", "Σ", "<|endoftext|>", "́", "😀"]
    return ["".join(random.choices(bits, k=random.randint(0, 15))) for _ in range(2000)] + ["ab" * 3000, "=-" * 2000, " " * 900 + "x"]


def test_encoding_equals_the_library_and_decodes_back(spark, mixed_texts):
    definition = queries.tokenizer_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    encoded = bpe.encode(docs(spark, [*enumerate(mixed_texts), (9999, None)]), definition)
    tokens = {r.doc_id: r.tokens for r in encoded.collect()}
    assert tokens.pop(9999) == []
    assert [tokens[i] for i in range(len(mixed_texts))] == [library.encode(t, add_special_tokens=False).ids for t in mixed_texts]
    texts = {r.doc_id: r.decoded for r in bpe.decode(encoded, definition).collect()}
    assert [texts[i] for i in range(len(mixed_texts))] == mixed_texts


def test_packing_is_gapless_and_tight(spark, mixed_texts):
    definition = queries.tokenizer_definition("word_bpe_49k.json")
    library, capacity = Tokenizer.from_str(definition), 40
    pieces = packing.pack(docs(spark, [*enumerate(mixed_texts[:600]), (9999, None)]), definition, capacity).toPandas()
    want = {(i, k, k * capacity, len(p), zlib.crc32(np.array(p, "<u4").tobytes()))
            for i, t in [*enumerate(mixed_texts[:600]), (9999, "")] for ids in [library.encode(t, add_special_tokens=False).ids + [1]]
            for k in range(-(-len(ids) // capacity)) for p in [ids[k * capacity:(k + 1) * capacity]]}
    assert set(pieces[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == want
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= capacity
    assert pieces["sequence_id"].nunique() <= 1.02 * pieces["length"].sum() / capacity + 1
    assert packing.pack(docs(spark, [(1, "a")]).limit(0), definition).count() == 0


def test_licenses(spark):
    notice = licenses.TEMPLATES[2][1]
    rows = [(1, "x y z. " + notice.upper() + " more"), (2, "Released under the MIT License"), (3, "the license under the MIT"),
            (4, None), (5, ""), (6, "a " * 5000 + "licensed under CC BY-NC 4.0!")]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(docs(spark, rows)).collect()}
    assert got == {(1, "MIT"), (2, "MIT"), (6, "CC-BY-NC-4.0")}


def test_related_licenses_are_told_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version. ")
    gpl2, agpl = gnu.format("program", "General", "2"), gnu.format("program", "Affero General", "3")
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    want = {gpl2: {"GPL-2.0"}, agpl: {"AGPL-3.0"}, gpl2 + agpl: {"GPL-2.0", "AGPL-3.0"}, gnu.format("program", "General", "3"): {"GPL-3.0"},
            gnu.format("library", "Lesser General", "2.1"): {"LGPL-2.1"}, "See the GNU General Public License, version 2.": {"GPL-2.0"},
            isc + ", provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
            "This book is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"}}
    found = licenses.find_licenses(docs(spark, enumerate(want))).collect()
    assert {t: {r.license for r in found if r.doc_id == i} for i, t in enumerate(want)} == want


def test_line_dedup_equals_brute_force(spark):
    random.seed(7)
    rows = [(i, "\n".join(random.choices(["a", "b b", "c c c", "d", "", "e e"], k=random.randint(0, 12)))) for i in range(40)]
    runs, first, gone = [], {}, set()
    for i, text in rows:
        lines = [(k, x) for k, x in enumerate(text.split("\n")) if x]
        runs += [(i, lines[a][0], lines[b][0], tuple(x for _, x in lines[a:b + 1])) for a in range(len(lines))
                 for b in range(a, len(lines)) if sum(len(x.split()) for _, x in lines[a:b + 1]) >= 7]
    for run in runs:
        first.setdefault(run[3], run)
    for i, a, b, words in runs:
        source = first[words]
        if source[:2] != (i, a):
            gone |= {(i, k) for k in range(max(a, source[2] + 1) if source[0] == i else a, b + 1)}
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs(spark, [*rows, (900, None)]), 7).collect()}
    assert gone and got == {i: "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in rows} | {900: None}


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, sf0001):
    table = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    kept = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf0001)
        assert kept.columns == table.columns
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() <= table.count()


def test_pipeline_keeps_unlabelled_documents(spark, sf0001, tmp_path):
    table = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, table, sf0001)
    assert kept.count() == table.where(F.col("text").rlike(r"\p{L}")).count() > 0
    table.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_language_sample_is_bounded_whatever_the_ids(spark, monkeypatch):
    read, fit = [], language._svm
    monkeypatch.setattr(language, "_svm", lambda x, y: read.append(len(y)) or fit(x, y))
    rows = [(None if i % 3 else 7, f"{w} {i}", w) for i in range(900) for w in ("the", "der")] + [(8, "the same", "the")] * 900
    language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_per_language=50)
    assert read == [100]


def test_repeated_rows_do_not_link_other_documents(spark):
    random.seed(8)
    rows = []
    for i in range(0, 120, 2):
        words = [f"w{random.randrange(10 ** 6)}" for _ in range(100)]  # 97 runs of four words
        other = [w + "x" if k in (30, 60) else w for k, w in enumerate(words)]  # 89 of them: a similarity of 0.848
        rows += [(i, " ".join(words)), (i + 1, " ".join(other))]
    found = ngram_join.jaccard_components(docs(spark, rows + rows), 4, 85).collect()
    assert len(found) == 240 and all(r.component_id == r.doc_id for r in found)


def test_line_dedup_takes_every_row_as_a_document(spark):
    passage = "a b c\nd e f\ng h i"
    rows = [(None, passage + "\ny"), (None, "z\n" + passage), (1, passage), (1, passage), (2, "x\n" + passage)]
    got = line_dedup.drop_repeated_passages(docs(spark, rows), 7).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, passage + "\ny"), (0, "z"), (1, ""), (1, ""), (2, "x")]


# Rows without an id, rows that share one, and an id that no floating-point number holds.
ODD_IDS = [None, None, 7, 7, 2**53 + 1]


def test_embedding_groups_take_every_row_as_a_vector(spark):
    a, b = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [*zip(ODD_IDS, [a, b, a, a, b]), (None, None), (5, [0.0, 0.0, 1.0]), (None, [0.0, 0.0, -1.0])]
    found = embedding_dups.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    big = 2**53 + 1
    assert sorted(map(tuple, found), key=repr) == sorted([
        (None, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True), (None, 1, big, False), (big, 1, big, True),
        (None, 0, None, True), (5, 0, 5, True), (None, 0, None, True)], key=repr)
    nameless = embedding_dups.near_duplicates(spark.createDataFrame([(None, a), (None, a)], "vec_id long, embedding array<double>"))
    assert sorted((r.n_links, r.component_id, r.kept) for r in nameless.collect()) == [(1, None, False), (1, None, True)]
    assert embedding_dups.near_duplicates(nameless.selectExpr("vec_id", "array(1D) embedding").where("false")).count() == 0


def test_ids_stay_as_they_are(spark):
    rules = spark.createDataFrame(list(queries.URL_RULES), "verdict string, host string, path string")
    pages = spark.createDataFrame([(i, "http://a.com/") for i in ODD_IDS], "page_id long, url string")
    assert sorted((r.page_id or 0 for r in url_filter.judge_urls(pages, rules).collect())) == [0, 0, 7, 7, 2**53 + 1]
    packed = packing.pack(docs(spark, [(i, "a b") for i in ODD_IDS]), queries.tokenizer_definition("word_bpe_49k.json")).collect()
    assert sorted(r.doc_id or 0 for r in packed) == [0, 0, 7, 7, 2**53 + 1] and {r.offset for r in packed} == {0, 3, 6, 9, 12}
    vectors = top_k.quantise(spark.createDataFrame([(i, [1.0]) for i in [*ODD_IDS, 2**53]], "vec_id long, embedding array<double>"))
    assert {r.id for r in top_k.top_k(vectors.where("id = 7"), vectors).collect()} == {2**53, 2**53 + 1}
    notice = "Released under the MIT License"
    found = licenses.find_licenses(docs(spark, [(i, notice) for i in ODD_IDS])).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 0, 7, 7, 2**53 + 1]
    assert licenses.find_licenses(docs(spark, [(1, notice)]).where("false")).count() == 0


def test_document_groups_link_through_nameless_documents(spark):
    words = [f"w{i}" for i in range(60)]
    chain = [" ".join([*words[:k], *words[k + 1:]]) for k in (59, 0)]  # both near the whole text, not near each other
    rows = [(4, chain[0]), (None, " ".join(words)), (9, chain[1]), (None, "alone and nameless"), (9, "another text"), (None, None)]
    found = ngram_join.jaccard_components(docs(spark, rows), 4, 98).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 4), (4, 4), (9, 4), (9, 9)]


def test_near_duplicate_stage_keeps_other_texts_of_a_shared_id(spark, sf0001):
    a, b = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs(spark, [(5, a), (1, a), (5, b), (None, a), (None, b + " end")]), sf0001)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, a), (5, b)]
    assert corpus_pipeline.drop_near_duplicates(spark, kept.where("false"), sf0001).count() == 0


def test_a_passage_in_a_third_of_all_documents(spark):
    passage = "\n".join(f"line {i} of what many repeat" for i in range(12))
    rows = [(i, f"own words {i}\n{passage}\nlast {i}" if i % 3 == 0 else f"own words {i}") for i in range(600)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs(spark, rows)).collect()}
    assert got == {i: t if i == 0 else t.replace(f"\n{passage}", "") for i, t in rows}
    assert line_dedup.drop_repeated_passages(docs(spark, rows).where("false")).count() == 0


def test_row_keys_are_unique_and_lasting(spark, sf0001):
    table = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for rows in (keyed_rows(table), keyed_rows(table.unionByName(table))):
        first = {tuple(r.key): r.doc_id for r in rows.select("key", "row.doc_id").collect()}
        assert len(first) == rows.count()
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
        try:
            assert {tuple(r.key): r.doc_id for r in rows.select("key", "row.doc_id").collect()} == first
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("percent", [0, 50, 66, 101])
def test_similarities_that_the_join_cannot_find_are_refused(spark, percent):
    with pytest.raises(ValueError, match="percent"):
        ngram_join.jaccard_components(spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), percent=percent)


def test_working_memory_of_shingles_does_not_grow_with_the_batch():
    texts = pa.array([" ".join(f"w{i * k % 7919}" for k in range(400)) for i in range(1, 3001)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], names=["id", "text"])
    assert batch.nbytes > 6 << 20
    tracemalloc.start()
    try:
        for part in text_segments([batch]):
            ngram_join.shingle_sets(part.column(1), 5)
        assert tracemalloc.get_traced_memory()[1] < 48 << 20
    finally:
        tracemalloc.stop()
