"""Fill-in-the-middle texts, web archives and clustering against plain computations.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import re
import zipfile

import numpy as np
import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

from reelgrid.llm import centroids, fill_in_middle, web_archives
from reelgrid.session import work_path


def expected_cut(doc_id, text, seed=7):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(lines[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_line_by_line_cut(spark):
    random.seed(5)
    bits = ["a", "é漢😀", "\n", "\n\n", "\r\n", " ", "<", "S>", "<P", "word word\n", " ", "\x00"]
    rows = [(i, "".join(random.choices(bits, k=random.randint(0, 30)))) for i in range(300)]
    rows += [(None, "no id\nat all\n"), (None, "no id"), (900, None), (901, ""), (902, "\n"), (903, "has <M> in it\n"),
             (904, "long line " * 200_000), (905, "x\n" * 250_001 + "end"), (3, "same id\nagain"), (3, "same id\nagain")]
    table = spark.createDataFrame([(i, t, 1, "f") for i, t in rows], "doc_id long, text string, n int, form string")
    moved = fill_in_middle.fill_in_middle(table)
    got = moved.withColumn("restored", fill_in_middle.restore(F.col("transformed"), F.col("form"))).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(
        ((i, *expected_cut(i, t or ""), t or "") for i, t in rows), key=repr)
    assert {r.form for r in got} == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(table, percent=0).where("form != 'plain'").count() == 0
    assert fill_in_middle.fill_in_middle(table.where("false")).count() == 0


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "d", 1) for i, u, h in rows],
                                 "page_id long, url string, html string, digest string, first int")


def test_pages_come_back_from_their_archives(spark):
    shared, page = "<p>shared</p>" * 20, "<html>é{}</html>"
    rows = [(i, f"http://a.example/{i % 7}?q= x&é", page.format("x" * (i * 37 % 300))) for i in range(10, 210)]
    rows += [(i, None, shared) for i in range(500, 400, -1)] + [(None, "http://b.example/", shared)]
    rows += [(2**53 + 1, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", "y" * 3_000_000), (7, "u", "y" * 3_000_000)]
    rows += [(None, "u", "z" * 500), (None, "u", "z" * 500)]
    packages = web_archives.write_pages(pages(spark, rows), work_path(spark, "archives"), package_bytes=3000)
    assert packages.count() > 4 and packages.agg(F.sum("records")).first()[0] == len(rows)
    read = web_archives.read_records(packages, range_bytes=1000).withColumn("id", web_archives.page_id(F.col("record_id")).cast("long"))
    read = read.withColumn("to", web_archives.page_id(F.col("refers_to")).cast("long")).collect()
    first = {}
    for i, _, html in rows:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    want = []
    for i, _, html in rows:
        data, to = (html or "").encode(), first.get(html)
        to = None if to == i else to
        want.append((i, "response" if to is None else "revisit", to, len(data), hashlib.sha256(data).hexdigest(), data if to is None else None))
    got = [(r.id, r.record_type, r.to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in read]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    empty = web_archives.write_pages(pages(spark, rows).where("false"), work_path(spark, "archives"))
    assert web_archives.read_records(empty).count() == 0


def package(tmp_path, monkeypatch, wide, method=zipfile.ZIP_STORED):
    if wide:  # as an archive of over 4 GB or 65,535 members would be written
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    record = web_archives.warc_record(12, "http://a.example/", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2026-01-01T00:00:00Z")
    path = tmp_path / f"{wide}-{method}.zip"
    with zipfile.ZipFile(path, "w", method) as out:
        out.comment = b"made for a test"
        out.writestr("archive/plain.warc", record * 3)
        out.writestr("archive/packed.warc.gz", gzip.compress(record) * 2)
        out.writestr("readme.txt", "not a web archive")
    return str(path)


@pytest.mark.parametrize("wide", [False, True])
def test_archives_of_other_writers(spark, tmp_path, monkeypatch, wide):
    path = package(tmp_path, monkeypatch, wide)
    with zipfile.ZipFile(path) as want, pafs.LocalFileSystem().open_input_file(path) as file:
        assert [(m.name, m.size, m.header) for m in web_archives.zip_members(file)] == [
            (m.filename, m.file_size, m.header_offset) for m in want.infolist()]
    records = web_archives.read_records(spark.createDataFrame([(path,)], "path string")).collect()
    assert [(r.record_id, bytes(r.payload)) for r in records] == [("urn:page:12", b"payload")] * 5


def test_unreadable_archives_are_named(spark, tmp_path, monkeypatch):
    packed = package(tmp_path, monkeypatch, False, zipfile.ZIP_DEFLATED)
    (tmp_path / "no.zip").write_bytes(b"<html>not found</html>")
    for path in (packed, str(tmp_path / "no.zip")):
        with pytest.raises(Exception, match=path):
            web_archives.read_records(spark.createDataFrame([(path,)], "path string")).count()


def test_record_reader_skips_other_records():
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    assert [(h["warc-type"], n, p) for h, n, p in web_archives.warc_records(io.BytesIO(info * 2))] == [("warcinfo", 4, b"abcd")] * 2


def test_nearest_centroids_equal_a_full_search():
    rng = np.random.default_rng(3)
    for spread, dims, k in ((1000, 6, 9), (2, 3, 12), (1, 2, 5), (50, 64, 40), (9, 5, 1)):
        x, c = (rng.integers(-spread, spread + 1, (n, dims)) for n in (500, k))
        x[:20] = c[rng.integers(0, k, 20)]
        distances = np.square(x[:, None] - c[None]).sum(axis=2)
        cluster, best = centroids.nearest(x, c)
        assert (cluster == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_clusters_equal_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(300, 4)), np.repeat(rng.normal(size=(1, 4)), 150, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), 1), (None, [1.0] * 4, 1), (2**53 + 1, [-1.0] * 4, 1)]
    odd = [(800, None, 1), (801, [1.0], 1), (802, [1.0, None, 1.0, 1.0], 1), (803, [1.0, float("nan"), 1.0, 1.0], 1),
           (804, [float("inf")] * 4, 1), (805, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int")
    q = [[int(np.floor(256 * np.float64(np.float32(x)))) for x in v] for _, v, _ in rows]
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"2:{'' if rows[i][0] is None else rows[i][0]}".encode()).hexdigest(), q[i]))
    c, x = np.array([q[i] for i in order[:8]]), np.array(q)
    for step in range(4):
        distances = np.square(x[:, None] - c[None]).sum(axis=2)
        cluster, best = distances.argmin(axis=1), distances.min(axis=1)
        if step < 3:
            c = np.array([x[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else c[k] for k in range(len(c))])
    want = [(r[0], int(k), int(d), int(best[cluster == k].sum()), int(best.sum()), c[k].tolist()) for r, k, d in zip(rows, cluster, best)]
    got = centroids.cluster_vectors(table, clusters=8, passes=3, dims=4)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(want, key=repr)
    assert centroids.cluster_vectors(table.where("vec_id >= 800 AND vec_id < 900"), dims=4).count() == 0
    few = centroids.cluster_vectors(table.where("vec_id < 3"), dims=4).collect()
    assert {r.distance for r in few} == {0} and len(few) == 3
    huge = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert centroids.cluster_vectors(huge, clusters=1, dims=2).where("distance > 0").count() == 2
