"""Tests for suffix array construction and substring deduplication against brute-force references."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_docs,
    make_edge_case_documents,
    generate_text,
    collect_records,
)
from tests.support import rows_of
from tillstar.llm import anchors, repeats, suffixes
from tillstar.llm.anchors import AnchorScheme
from tillstar.llm.jobs import repeated_passages
from tillstar.llm.repeats import remove_repeats
from tillstar.llm.suffixes import encode_byte_grams, build_suffix_array

PERIODIC_TEXTS = st.lists(
    st.sampled_from(["a", "b" * 11, "abc" * 5, "é", "12345"]), max_size=12
).map("".join)


def without_repeats(texts, window_size):
    """Deduplicate substrings by brute force, yielding the removed spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window_size]
        for data in texts
        for start in range(len(data) - window_size + 1)
    )
    for data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if counts[data[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@given(
    st.lists(
        st.sampled_from([b"\0", b"\0" * 9, b"a", b"ab" * 7, b"\xff"]), max_size=40
    ).map(b"".join)
)
@settings(database=None, deadline=None)
def test_bucket_pointer_refinement_sorts_suffixes(data):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffixes, "_SUFFIXES_PER_STEP", 3)
        full_order, prefix_order = (
            build_suffix_array(encode_byte_grams(data), depth).tolist()
            for depth in (len(data) + 9, 20)
        )
    assert full_order == sorted(range(len(data)), key=lambda start: data[start:])
    assert [data[start : start + 20] for start in prefix_order] == [
        data[start : start + 20] for start in full_order
    ]


def test_identical_windows_share_anchor_regardless_of_offset(monkeypatch):
    monkeypatch.setattr(anchors, "_WINDOWS_PER_STEP", 700)
    data = (generate_text(1, 100) + "a" * 900 + generate_text(1, 100)[7:]).encode()
    run_anchors, offsets = AnchorScheme(40, 13).runs(data)
    assert offsets[0] == 0 and offsets[-1] == len(data) - 39
    anchor_by_window = {}
    for anchor, run_start, run_end in zip(run_anchors, offsets, offsets[1:]):
        assert all(
            anchor_by_window.setdefault(data[start : start + 40], anchor) == anchor
            for start in range(run_start, run_end)
        )


@given(st.lists(PERIODIC_TEXTS, min_size=1))
@settings(database=None, deadline=None, max_examples=300)
def test_runs_with_shared_anchors_cover_all_duplicate_spans(texts):
    for scheme in (AnchorScheme(14, 8), AnchorScheme(14, 14)):
        data = pa.array(texts).cast(pa.binary())
        anchors_by_doc = scheme.anchors(data).to_pylist()
        counts = Counter(itertools.chain(*anchors_by_doc))
        shared_runs = [
            [index for index, anchor in enumerate(doc_anchors) if counts[anchor] > 1]
            for doc_anchors in anchors_by_doc
        ]
        run_indices = pa.array(shared_runs, pa.list_(pa.int32()))
        batch = pa.record_batch(
            {"key": range(len(data)), "data": data, "numbers": run_indices}
        )
        runs = pa.concat_batches(scheme.cut([batch])).sort_by("anchor")
        spans = [
            span
            for span_batch in scheme.repeated_spans(runs)
            for span in span_batch.to_pylist()
        ]
        expected = [
            (doc_id, span)
            for doc_id, (doc_spans, _) in enumerate(without_repeats(texts, 14))
            for span in doc_spans
        ]
        covered = {
            (span["key"], offset)
            for span in spans
            for offset in range(span["start"], span["end"])
        }
        assert covered == {
            (doc_id, offset) for doc_id, span in expected for offset in range(*span)
        }


def test_prose_has_low_anchor_density():
    data = generate_text(1, 5000).encode()
    assert len(AnchorScheme(200, 66).runs(data)[0]) < len(data) / 60


@pytest.mark.parametrize("runs_per_anchor", [3, 8192])
def test_substring_deduplication_matches_brute_force(
    spark, as_if_large, runs_per_anchor
):
    rng = random.Random(2)
    passage = generate_text("passage", 30, "de")
    excerpts = [
        passage[rng.randrange(60) :][: rng.randrange(20, 90)] for _ in range(60)
    ]
    texts = [
        f"{generate_text(seed, 8)}{excerpt}{generate_text(-seed, 8)}"
        for seed, excerpt in enumerate(excerpts, 1)
    ]
    texts += [
        "x" * 29,
        "y" * 30,
        "z" * 31,
        "é" * 900,
        *["w" * 29] * 2,
        "01234567890123456789",
        "01234567890123456789",
    ]
    texts += ["".join(rng.choices(["ab", "aab"], k=200)) for _ in range(5)]

    records = collect_records(
        remove_repeats(make_docs(spark, enumerate(texts)), 30, runs_per_anchor).orderBy(
            "doc_id"
        )
    )
    actual = [
        ([tuple(span.values()) for span in row["spans"]], row["kept"])
        for row in records
    ]
    assert actual == list(without_repeats(texts, 30))


def test_edge_case_documents_match_brute_force(spark, odd_corpus):
    doc_ids, texts, *_ = zip(*make_edge_case_documents())
    expected = [
        (
            doc_id,
            size := len((text or "").encode()),
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, (spans, remaining) in zip(
            doc_ids, texts, without_repeats(texts, 200)
        )
    ]
    assert Counter(rows_of(repeated_passages(spark, odd_corpus))) == Counter(expected)


def test_frequent_run_lookup_has_one_row_per_passage_not_per_window(spark, monkeypatch):
    lookup_tables = []
    original_look_up = repeats.look_up

    def look_up_spy(rows, lookup, spread_by):
        lookup_tables.append(lookup.table)
        return original_look_up(rows, lookup, spread_by=spread_by)

    monkeypatch.setattr(repeats, "look_up", look_up_spy)
    deduplicated_df = remove_repeats(
        make_docs(spark, enumerate([generate_text("passage", 20)] * 5)),
        30,
        runs_per_anchor=3,
    )
    assert rows_of(deduplicated_df, "kept") == [(b"",)] * 5
    assert set(Counter(rows_of(lookup_tables[-1], "run")).values()) == {1}
