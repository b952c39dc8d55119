"""K-way merge of sorted string runs using an LCP-aware loser tree (Bingmann, Eberle and Sanders 2017)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

Run = Iterator[tuple[int, bytes]]

_EXHAUSTED = (-1, b"")


def merge_runs(runs: Sequence[Run], width: int) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of ``(lcp, key)`` pairs, where every key is ``width`` bytes long.

    ``lcp`` is the length of the longest common prefix (LCP) with the previous key of the same run. Yields
    ``(run_index, lcp, key)``, with ``lcp`` relative to the previous key in the merged output.

    Each node stores the loser of its comparison and the loser's LCP with the winner. Along the path of a run's next
    key, all LCPs are relative to the last key emitted. The key with the longer LCP therefore wins without reading
    either key, and on a tie only the bytes after the common prefix are compared.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    runs = [*runs, *[iter(())] * (n_leaves - len(runs))]
    heads = [b""] * n_leaves
    # Initialize the tree with sentinels that sort before all real keys; the first ``n_leaves`` replays evict them.
    losers = [0] * n_leaves
    lcps = [width + 1] * n_leaves
    pending_runs = list(range(n_leaves))
    while True:
        if pending_runs:
            winner = pending_runs.pop()
        lcp, heads[winner] = next(runs[winner], _EXHAUSTED)
        node = winner + n_leaves
        while node := node >> 1:
            node_lcp = lcps[node]
            if node_lcp > lcp:
                losers[node], winner = winner, losers[node]
                lcps[node], lcp = lcp, node_lcp
            elif node_lcp == lcp and 0 <= lcp < width:
                winner_key = heads[winner]
                loser_key = heads[losers[node]]
                winner_value = winner_key[lcp]
                loser_value = loser_key[lcp]
                if winner_value == loser_value:
                    winner_value = int.from_bytes(winner_key[lcp:])
                    loser_value = int.from_bytes(loser_key[lcp:])
                    lcps[node] = width - (
                        (winner_value ^ loser_value).bit_length() + 7 >> 3
                    )
                if loser_value < winner_value:
                    losers[node], winner = winner, losers[node]
        if not pending_runs:
            if lcp < 0:
                return
            yield winner, lcp, heads[winner]
