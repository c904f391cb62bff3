"""Test the window origin exchange and interval sweeps against brute-force implementations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm import origins
from tillhouse.llm.intervals import find_covered_ranges, compute_island_ids

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)

PACKET_COLUMNS = [column.split()[0] for column in origins.PACKETS_SCHEMA.split(",")]
PACKET_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
SCHEMA = pa.schema(zip(PACKET_COLUMNS, PACKET_TYPES, strict=True))
WINDOWS = st.lists(st.tuples(st.integers(-4, 4), st.integers(-2, 3), st.integers(0, 3)))
INTERVALS = st.lists(
    st.tuples(*(st.integers(1, max_value) for max_value in (2, 20, 6, 2)))
)


def to_matrix(rows: list[tuple], width: int) -> np.ndarray:
    return np.array(rows, np.int64).reshape(-1, width)


def table(batches) -> pa.Table:
    return pa.Table.from_batches(
        [pa.record_batch(batch, schema=SCHEMA) for batch in batches], SCHEMA
    )


def filter_packets(packets: pa.Table, column: str, value) -> pa.Table:
    return packets.filter(pc.equal(packets[column], value))


@hypothesis_settings
@given(st.lists(WINDOWS, max_size=4))
def test_shared_windows_resolve_to_first_occurrence_for_any_chunking(chunks):
    packets = table(
        batch
        for n, windows in enumerate(chunks)
        for batch in origins.build_origin_requests(n, to_matrix(windows, 3), 3)
    )
    requests = filter_packets(packets, "kind", "asking")
    responses = table(
        batch
        for n in range(3)
        for batch in origins.answer(filter_packets(requests, "bucket", n))
    )
    received = pa.concat_tables([responses, filter_packets(packets, "kind", "waiting")])
    all_windows = sorted(sum(chunks, []))
    origin_by_key = {key: (doc_id, span) for key, doc_id, span in reversed(all_windows)}
    shared_keys = {
        key for key, doc_id, _ in all_windows if doc_id != origin_by_key[key][0]
    }
    for chunk_id, windows in enumerate(chunks):
        actual = origins.resolve_origins(
            filter_packets(received, "chunk", chunk_id)
        ).tolist()
        assert sorted(actual) == sorted(
            [*w, *origin_by_key[w[0]]] for w in windows if w[0] in shared_keys
        )


def test_hot_key_sends_only_two_windows_to_its_bucket():
    packets = table(
        origins.build_origin_requests(
            0, to_matrix([(7, doc_id, 1) for doc_id in range(50_000)], 3), 5
        )
    )
    assert origins.decode_packets(packets, "asking", 3).tolist() == [
        [7, 0, 1],
        [7, 49_999, 1],
    ]
    assert max(packets["size"].to_pylist()) <= origins.WINDOWS_PER_PACKET


@hypothesis_settings
@given(INTERVALS, st.integers(1, 4))
def test_covered_ranges_are_maximal_runs_meeting_min_depth(rows, min_depth):
    groups, starts, sizes, weights = to_matrix(rows, 4).T
    *bounds, members = find_covered_ranges(
        groups, starts, starts + sizes, weights, min_depth
    )
    ranges = [
        (groups[members[n][0]], *span)
        for n, span in enumerate(zip(*bounds, strict=True))
    ]
    covered_positions = [
        (group, pos)
        for group in (1, 2)
        for pos in range(30)
        if sum(
            w for g, start, size, w in rows if g == group and 0 <= pos - start < size
        )
        >= min_depth
    ]
    assert [
        (group, pos) for group, start, stop in ranges for pos in range(start, stop)
    ] == covered_positions
    assert all((group, stop) not in covered_positions for group, _, stop in ranges)


def test_islands_merge_overlapping_and_adjacent_intervals_within_group():
    rows = [(0, 4, 6), (0, -9, 4), (1, 5, 9), (0, -3, -2), (0, 7, 8)]
    assert compute_island_ids(*to_matrix(rows, 3).T).tolist() == [0, 0, 2, 0, 1]
