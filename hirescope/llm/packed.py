"""Arrays of numbers packed into binary columns, for blocks and buckets that exchange many small items."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def unpack(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers stored in a binary column, and which row each is from."""
    parts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return np.concatenate([np.empty(0, kind), *parts]), np.repeat(np.arange(len(parts)), [len(x) for x in parts])


def pack_by(group: np.ndarray, name: str, block: np.ndarray | int, columns: dict[str, np.ndarray], schema: pa.Schema) -> pa.Table:
    """One row for each value of the sorted ``group``, with that part of each column as bytes."""
    edges = np.flatnonzero(np.append(True, np.diff(group) != 0)) if len(group) else np.empty(0, np.int64)
    ends = np.append(edges[1:], len(group))
    made = {name: group[edges].astype(np.int64)}
    if name != "block":
        made["block"] = np.full(len(edges), block, np.int64)
    made |= {c: pa.array([x[a:b].tobytes() for a, b in zip(edges, ends)], pa.binary()) for c, x in columns.items()}
    return pa.table({f.name: made[f.name] for f in schema}, schema)


def squeeze(values: np.ndarray) -> bytes:
    """Numbers in few bytes: the first bytes of all, then the second ones and so on, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    """What :func:`squeeze` made of each row's numbers."""
    found = []
    for x in column.to_pylist():
        with pa.CompressedInputStream(pa.py_buffer(x), "zstd") as stream:
            planes = np.frombuffer(stream.read(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
        found.append(np.ascontiguousarray(planes.T).view(kind)[:, 0])
    return found


def ddl_of(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in schema)
