"""Vector groups against brute force, and WARC archives by round trip and damage."""

import hashlib
import math

import numpy as np
import pytest
import zstandard

from anemo.llm import spherical_caps, warc_archives


def test_caps_find_pairs_at_the_threshold():
    draw, found = np.random.default_rng(5), 0
    filters = spherical_caps.CapFilters.for_rows(50_000, 64)
    x, noise = draw.standard_normal((2, 400, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    y = 0.93 * x + math.sqrt(1 - 0.93**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    for a, b in zip(filters.decode(x), filters.decode(y), strict=True):
        found += bool(np.intersect1d(a, b).size)
    assert found >= 0.97 * 400


@pytest.mark.parametrize("rows", [1_000_000, 100_000_000])
def test_caps_find_pairs_in_large_tables(rows):
    filters = spherical_caps.CapFilters.for_rows(rows, 64)
    assert filters.sharing(*spherical_caps.pairs_at(0.93, 64, 1000, seed=8)) >= 0.985


def test_vector_groups(spark):
    draw = np.random.default_rng(6)
    centre = draw.standard_normal(16)
    near = [(centre + 0.05 * draw.standard_normal(16)).tolist() for _ in range(30)]
    rows = [(i, v, 1) for i, v in enumerate(near)] + [(100, near[0], 1), (101, near[0], 2), (102, near[0], None)]
    rows += [(103, None, 1), (104, [], 1), (105, [0.0] * 16, 1), (106, [float("nan")] * 16, 1), (107, [None] * 16, 1), (108, [-x for x in near[0]], 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, id string")
    found = {r.vec_id: r for r in spherical_caps.similar_vectors(frame).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links == 30 and found[i].component_id == 0 for i in [*range(30), 100])
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(101, 109))
    assert spherical_caps.similar_vectors(frame.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [1.0, 0.1])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in spherical_caps.similar_vectors(frame).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4)}


def test_large_filters_are_compared_in_blocks(spark):
    """Made-up near copies that all meet in the same filters, and a few vectors that link with none."""
    draw = np.random.default_rng(7)
    x = draw.standard_normal(16) + 0.2 * draw.standard_normal((90, 16))
    x = np.concatenate([x, draw.standard_normal((10, 16))])
    frame = spark.createDataFrame([("a", i, 1 + i % 3, v.tolist()) for i, v in enumerate(x)], "label string, id long, copies long, embedding array<double>")
    rows = spherical_caps.filter_rows(frame, {16: spherical_caps.CapFilters(16, 4, 60)})
    dealt = spherical_caps.in_blocks(rows, 20)
    assert dealt.groupBy("label", "filter", "a", "b").count().agg({"count": "max"}).first()[0] < 70
    found = spherical_caps.links_in_filters(rows, 0.93, 20).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & ~np.eye(len(x), dtype=bool)
    counts = np.zeros(len(x), int)
    for r in found:
        counts[r.id] += r.n
        assert r.n or near[r.id, r.to]
    assert counts.tolist() == (near @ (1 + np.arange(len(x)) % 3)).tolist() and counts.max() > 60


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "Fair weather, said the harbour master. " * 20
    rows = [(i, f"http://example.org/{i}", f"{page}{i}</p>") for i in range(40)]
    rows += [(50, "http://example.org/a b\r\nX: y", page), (51, None, page), (-3, "u", page), (52, "u", None), (53, "u", ""), (54, "u", "short"), (55, "u", "short")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    path = str(tmp_path / "archives")
    warc_archives.write_archives(frame, path)
    found = {r.page_id: r for r in warc_archives.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload, got = (html or "").encode(), found[page_id]
        assert (got.payload_bytes, got.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got.record_type == "revisit" or bytes(got.payload) == payload
    assert {k for k, r in found.items() if r.refers_to == -3} == {50, 51}


def test_damaged_archives_are_refused():
    record = warc_archives.make_record(1, "u", b"text", hashlib.sha256(b"text").hexdigest(), None, "2025-01-01T00:00:00Z")
    archive = zstandard.compress(record)
    assert [r.payload for r in warc_archives.read_archive(archive)] == [b"text"]
    with pytest.raises(warc_archives.ArchiveError):
        list(warc_archives.read_archive(archive[:-20]))
    for damaged in (record.replace(b"text", b"test"), record[:-1], record.replace(b"WARC-Date", b"Date")):
        with pytest.raises(warc_archives.ArchiveError):
            warc_archives.parse_record(damaged)
