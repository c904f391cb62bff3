"""Find each window's origin: the first window in the corpus with the same key.

There is roughly one window per four words, too many to shuffle as individual rows, so they are
batched into packets. Each task buffers the windows of whole texts into a chunk and sends only the
first and last occurrence of each key to that key's bucket. The bucket responds with the origins,
which the chunk propagates to its deferred windows. This bounds skew: a bucket receives at most two
windows per key from each chunk.

Windows are the rows of an integer matrix: ``key``, ``doc_id`` and ``span``, followed by
``source_id`` and ``source_span`` once the origin is known.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import find_indices, is_run_start
from tillhouse.llm.batches import map_groups
from tillhouse.llm.scratch import Materializer, scratch_tables

CHUNK_WINDOWS = 1 << 18
WINDOWS_PER_PACKET = 1 << 12

PACKETS_SCHEMA = "kind string, chunk long, bucket long, size int, windows binary"


def encode_packets(
    kind: str, windows: np.ndarray, chunk_ids: np.ndarray | int, num_buckets: int = 1
) -> list:
    """Encode windows as ``PACKETS_SCHEMA`` columns, partitioned by chunk and key bucket.

    Payloads are byte-transposed (all first bytes, then all second bytes, etc.) to compress well.
    """
    chunk = np.broadcast_to(chunk_ids, len(windows))
    bucket = (windows[:, 0] >> 1) % num_buckets
    order = np.lexsort((bucket.astype(np.min_scalar_type(num_buckets)), chunk))
    chunk = chunk[order]
    bucket = bucket[order]
    data = windows.take(order, axis=0).view(np.uint8)
    is_packet_start = is_run_start(chunk, bucket)
    is_packet_start[::WINDOWS_PER_PACKET] = True
    starts = np.flatnonzero(is_packet_start)
    sizes = np.diff(starts, append=len(data))
    payloads = [
        data[start : start + size].T.tobytes()
        for start, size in zip(starts, sizes, strict=True)
    ]
    return [[kind] * len(starts), chunk[starts], bucket[starts], sizes, payloads]


def decode_packets(packets: pa.Table, kind: str, width: int) -> np.ndarray:
    """Decode all packets of the given ``kind`` into a window matrix with ``width`` columns."""
    payloads = packets.filter(pc.equal(packets["kind"], kind))["windows"].to_pylist()
    planes = [
        np.frombuffer(payload, np.uint8).reshape(8 * width, -1)
        for payload in [b"", *payloads]
    ]
    return np.ascontiguousarray(np.hstack(planes).T).view(np.int64)


def chunks_of(
    batches: Iterable[np.ndarray], size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a task's windows in chunks of about ``size``, each with a globally unique id."""
    chunk_id = TaskContext.get().partitionId() << 32
    buffer = []
    for windows in batches:
        buffer.append(windows)
        if sum(map(len, buffer)) >= size:
            yield chunk_id, np.concatenate(buffer)
            chunk_id, buffer = chunk_id + 1, []
    if buffer:
        yield chunk_id, np.concatenate(buffer)


def _find_duplicate_keys(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of duplicate-key windows in sort order, and a mask of each key's first."""
    order = np.argsort(windows[:, 0])
    is_first = is_run_start(windows[order, 0])
    indices = order[~(is_first & np.roll(is_first, -1))]
    indices = indices[np.lexsort(windows[indices].T[::-1])]
    return indices, is_run_start(windows[indices, 0])


def build_origin_requests(
    chunk_id: int, windows: np.ndarray, num_buckets: int
) -> Iterator[list]:
    """Yield a chunk's origin request packets, then the packets of its deferred windows."""
    indices, is_first = _find_duplicate_keys(windows)
    is_deferred = np.zeros(len(windows), bool)
    is_deferred[indices] = ~(is_first | np.roll(is_first, -1))
    yield encode_packets("asking", windows[~is_deferred], chunk_id, num_buckets)
    yield encode_packets("waiting", windows[is_deferred], chunk_id)


def answer(asking: pa.Table) -> Iterator[list]:
    """Yield a bucket's response: windows whose key spans multiple documents, with their origins."""
    windows = decode_packets(asking, "asking", 3)
    chunk_ids = np.repeat(asking["chunk"].to_numpy(), asking["size"].to_numpy())
    indices, is_first = _find_duplicate_keys(windows)
    group_ids = np.cumsum(is_first) - 1
    first = indices[is_first][group_ids]
    last = indices[np.roll(is_first, -1)][group_ids]
    is_shared = windows[first, 1] < windows[last, 1]
    indices = indices[is_shared]
    first = first[is_shared]
    yield encode_packets(
        "answered",
        np.hstack([windows[indices], windows[first, 1:]]),
        chunk_ids[indices],
    )


def resolve_origins(packets: pa.Table) -> np.ndarray:
    """Return a chunk's windows whose key spans multiple documents, with their origins."""
    resolved = decode_packets(packets, "answered", 5)
    deferred = decode_packets(packets, "waiting", 3)
    indices = find_indices(deferred[:, 0], resolved[:, 0])
    return np.vstack(
        [
            resolved,
            np.hstack([deferred[indices >= 0], resolved[indices[indices >= 0], 3:]]),
        ]
    )


def exchange_packets(
    packets: DataFrame,
    on_chunk: Callable[[pa.Table], Iterable[list]],
    schema: str,
    store: Materializer,
) -> DataFrame:
    """Resolve requests by bucket, then materialize the output of ``on_chunk`` for each chunk.

    ``packets`` must be materialized, because a retried task may produce different chunk boundaries.
    Responses are materialized too, so the first shuffle is freed before the second is written.
    """
    is_request = F.col("kind") == "asking"
    with scratch_tables(packets.sparkSession) as temp_store:
        responses = temp_store(
            map_groups(packets.where(is_request), "bucket", answer, PACKETS_SCHEMA)
        )
        chunk_packets = responses.unionByName(packets.where(~is_request))
        return store(map_groups(chunk_packets, "chunk", on_chunk, schema))
