"""Task-local helpers to build, serialize, merge and scan sorted runs of sampled suffixes.

Sorting every suffix would shuffle about 100 times the corpus size. Instead, each text window is represented by the
suffix at its minimizer, the position of its seed (k-mer) with the smallest hash. Equal windows have the minimizer at
the same offset, and adjacent windows usually share it, so only about 1 in 40 suffixes is sorted and no repeat is
missed. Each suffix stores the bytes of all its windows, so matching is exact; hashes only drive sampling and routing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from wardloom.llm.loser_tree import merge_runs

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A suffix's start position, the number of bytes its windows cover ahead of and behind it, and its bucket routing key.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("ahead", "<i2"),
        ("behind", "<i2"),
        ("route", "<u4"),
    ]
)
_LCP_DTYPE = np.dtype("<i2")


@dataclass(frozen=True)
class WindowConfig:
    """The window length (the minimum length of a repeat, in bytes) and the sizes derived from it."""

    window: int

    @property
    def seed(self) -> int:
        return (self.window + 4) // 5

    @property
    def reach(self) -> int:
        """The maximum offset of a minimizer from the start of its window."""
        return self.window - self.seed


@dataclass(frozen=True, eq=False)
class Suffixes:
    """A batch of suffixes, one per row.

    ``ahead`` holds the bytes from the suffix start onward and ``behind`` the preceding bytes in reverse order, both
    zero-padded. ``places`` holds the ``LOCATION_DTYPE`` records.
    """

    ahead: np.ndarray
    behind: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, rows: np.ndarray | slice) -> Suffixes:
        return Suffixes(self.ahead[rows], self.behind[rows], self.places[rows])

    @staticmethod
    def concatenate(parts: Sequence[Suffixes]) -> Suffixes:
        return Suffixes(
            *map(
                np.concatenate,
                zip(*((p.ahead, p.behind, p.places) for p in parts), strict=True),
            )
        )

    def sorted(self) -> Suffixes:
        return self[_argsort_rows(self.ahead)]


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or zero for the first row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1).astype(_LCP_DTYPE)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash of each row of bytes."""
    words = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8")
    hashes = np.zeros(len(rows), np.uint64)
    for column in words.T:
        hashes = (hashes ^ hashes >> 29 ^ column) * _HASH_MULTIPLIER
    return (hashes >> 32).astype(np.uint32)


def find_minimizers(data: np.ndarray, config: WindowConfig) -> np.ndarray:
    """Return the position in ``data`` of each window's lowest-hash seed, taking the leftmost on ties."""
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(config.seed):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> 32) + hashes[step:]
    packed_keys = hashes * _HASH_MULTIPLIER >> 32 << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(config.reach + 1):
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
    return packed_keys.astype(np.uint32).astype(np.int64)


def extract_suffixes(
    data: np.ndarray, starts: np.ndarray, locations: np.ndarray, config: WindowConfig
) -> Suffixes:
    """Extract the suffixes of ``data`` at ``starts``, with the ``ahead`` and ``behind`` lengths in ``locations``."""
    contexts = sliding_window_view(
        np.pad(data, (config.reach, config.window)), config.reach + config.window
    )
    ahead = contexts[starts, config.reach :]
    behind = contexts[starts, : config.reach][:, ::-1]
    return Suffixes(
        ahead * _length_mask(locations["ahead"], ahead),
        behind * _length_mask(locations["behind"], behind),
        locations,
    )


def pack_run(run: Suffixes) -> bytes:
    """Front-code and compress a sorted run. Each suffix omits the prefix it shares with the previous one."""
    lcps = common_prefix_lengths(run.ahead)
    sections = [
        np.array([len(run)], "<i4"),
        lcps,
        *(run.places[name] for name in LOCATION_DTYPE.names),
        run.ahead[
            _length_mask(run.places["ahead"], run.ahead)
            & ~_length_mask(lcps, run.ahead)
        ],
        run.behind[:, ::-1][_length_mask(run.places["behind"], run.behind)[:, ::-1]],
    ]
    return zstandard.compress(
        b"".join(section.tobytes() for section in sections), level=3
    )


def merge_packed_runs(
    blocks: Sequence[bytes], config: WindowConfig
) -> tuple[Suffixes, np.ndarray]:
    """Merge packed runs into one sorted run and return it with its LCP array."""
    runs, behind, locations = zip(
        *(_unpack_run(block, config) for block in blocks), strict=True
    )
    run_indices, lcps, keys = [], [], bytearray()
    for run_index, lcp, key in merge_runs(runs, config.window):
        run_indices.append(run_index)
        lcps.append(lcp)
        keys += key
    rows = np.empty(len(run_indices), np.int64)
    rows[np.argsort(run_indices, kind="stable")] = np.arange(len(run_indices))
    ahead = np.frombuffer(keys, np.uint8).reshape(-1, config.window)
    return Suffixes(
        ahead, np.concatenate(behind)[rows], np.concatenate(locations)[rows]
    ), np.array(lcps, _LCP_DTYPE)


def find_repeated_windows(
    run: Suffixes, lcps: np.ndarray, config: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Find the windows of a sorted run that also occur in that run at an earlier ``(doc_id, start)``.

    Returns the indices of the rows whose seed occurs more than once, and a boolean matrix with one flag per such row
    and offset: whether the window starting ``offset`` bytes before the suffix is a repeat. Two such windows are equal
    when their suffixes match on ``offset`` bytes behind and on the remaining bytes ahead. In each direction's sort
    order, matching suffixes form a contiguous range of sufficiently long LCPs.
    """
    same_seed_as_prev = lcps >= config.seed
    rows = np.flatnonzero(same_seed_as_prev | np.append(same_seed_as_prev[1:], False))
    locations, lcps = run.places[rows], lcps[rows]
    behind_order = _argsort_rows(run.behind[rows])
    behind_lcps = common_prefix_lengths(run.behind[rows[behind_order]])
    behind_ranks = np.argsort(behind_order)
    ranks = _rank_locations(locations)

    is_repeat = np.zeros((len(rows), config.reach + 1), bool)
    for offset in range(config.reach + 1):
        valid_rows = np.flatnonzero(
            (locations["behind"] >= offset)
            & (locations["ahead"] >= config.window - offset)
        )
        ahead_groups = np.cumsum(lcps < config.window - offset)[valid_rows]
        behind_groups = np.cumsum(behind_lcps < offset)[behind_ranks[valid_rows]]
        groups, group_ids = np.unique(
            ahead_groups * (len(rows) + 1) + behind_groups, return_inverse=True
        )
        min_ranks = np.full(len(groups), len(rows))
        np.minimum.at(min_ranks, group_ids, ranks[valid_rows])
        is_repeat[valid_rows, offset] = ranks[valid_rows] > min_ranks[group_ids]
    return rows, is_repeat


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a window from width 1 to ``length``, at most doubling it at each step."""
    width = 1
    while width < length:
        yield (step := min(width, length - width))
        width += step


def _length_mask(lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.arange(rows.shape[1], dtype=np.int16) < lengths[:, None]


def _argsort_rows(rows: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(rows)
        .view(f"V{rows.shape[1]}")
        .ravel()
        .argsort(kind="stable")
    )


def _rank_locations(locations: np.ndarray) -> np.ndarray:
    """Dense-rank locations by ``(doc_id, start)``. Locations from duplicate rows tie, so neither counts as earlier."""
    order = np.lexsort((locations["start"], locations["doc_id"]))
    doc_ids = locations["doc_id"][order]
    starts = locations["start"][order]
    ranks = np.zeros(len(locations), np.int64)
    ranks[order[1:]] = np.cumsum(
        (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] != starts[:-1])
    )
    return ranks


def _unpack_run(
    block: bytes, config: WindowConfig
) -> tuple[Iterator[tuple[int, bytes]], np.ndarray, np.ndarray]:
    buffer = memoryview(zstandard.decompress(block))

    def read(dtype: np.dtype | str, count: int) -> np.ndarray:
        nonlocal buffer
        section = np.frombuffer(buffer, dtype, count)
        buffer = buffer[section.nbytes :]
        return section

    n_rows = int(read("<i4", 1)[0])
    lcps, locations = read(_LCP_DTYPE, n_rows), np.empty(n_rows, LOCATION_DTYPE)
    for name in LOCATION_DTYPE.names:
        locations[name] = read(LOCATION_DTYPE[name], n_rows)
    tail_ends = np.cumsum(np.maximum(locations["ahead"] - lcps, 0))
    tails = read("u1", tail_ends[-1]).tobytes()
    behind = np.zeros((n_rows, config.reach), np.uint8)
    behind[:, ::-1][_length_mask(locations["behind"], behind)[:, ::-1]] = read(
        "u1", locations["behind"].sum()
    )
    return (
        _decode_front_coded(lcps.tolist(), tail_ends.tolist(), tails, config.window),
        behind,
        locations,
    )


def _decode_front_coded(
    lcps: list[int], tail_ends: list[int], tails: bytes, width: int
) -> Iterator[tuple[int, bytes]]:
    key, tail_start = b"", 0
    for lcp, tail_end in zip(lcps, tail_ends, strict=True):
        key = (key[:lcp] + tails[tail_start:tail_end]).ljust(width, b"\0")
        tail_start = tail_end
        yield lcp, key
