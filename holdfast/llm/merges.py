"""Speculative byte-pair encoding (BPE).

A token sequence is the BPE encoding of a word if and only if each token's own bytes merge into that token, and
each adjacent pair stays separate when its bytes are merged in isolation. A cheap guess can therefore be verified
pairwise: greedy longest match proposes the tokens, all pairs in all words are checked in one batch, and only words
that fail fall back to iterative merging. Words are ragged arrays of *symbols*, the ids of their individual bytes.
"""

import heapq

import numpy as np

from holdfast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
)

# Batched merging takes one iteration per merge of the longest word, so longer words are merged individually.
_SHORT_WORD_LENGTH = 64


class _PairTable:
    """Vectorized lookup table from id pairs to integers."""

    def __init__(self, entries: dict[tuple[int, int], int], missing: int):
        keys = np.array([left << 32 | right for left, right in entries], np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._values = np.append(
            np.array(list(entries.values()), np.int64)[order], missing
        )

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = self._keys.searchsorted(keys)
        return self._values[(indices + 1) * (self._keys[indices] == keys) - 1]


class MergeRules:
    """BPE merge rules for a vocabulary of ``size`` ids, given as (left, right, result) tuples in rank order."""

    def __init__(self, rules: list[tuple[int, int, int]], size: int):
        self._left, self._right, self._result = (
            np.array(rules, np.int64).reshape(-1, 3).T
        )
        self._never = len(rules)
        self._rank = _PairTable(
            {(left, right): rank for rank, (left, right, _) in enumerate(rules)},
            self._never,
        )
        ranks = np.arange(len(rules))
        self._made_by = np.full(size, -1)
        self._made_by[self._result] = ranks
        max_part_ranks = np.maximum(
            self._made_by[self._left], self._made_by[self._right]
        )
        if (self._made_by[self._result] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, which follows the merges of its parts"
            )

        # The trie only contains tokens whose bytes encode to that same token, so single tokens need no verification.
        symbols_by_token = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._made_by < 0).tolist()
        }
        for (left, right, result), is_reachable in zip(
            rules, self.compatible(self._left, self._right, ranks)
        ):
            if is_reachable and left in symbols_by_token and right in symbols_by_token:
                symbols_by_token[result] = (
                    symbols_by_token[left] + symbols_by_token[right]
                )
        edges, terminals = {}, {}
        for token, symbols in symbols_by_token.items():
            node = 0
            for symbol in symbols:
                node = edges.setdefault((node, symbol), len(edges) + 1)
            terminals[node] = token
        self._child = _PairTable(edges, 0)
        self._token_at = np.array(
            [terminals.get(node, -1) for node in range(len(edges) + 1)]
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words and return their tokens with per-word offsets."""
        tokens, word_ids = self.propose(symbols, offsets)
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[word_ids[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]] = (
            True
        )

        lengths = np.diff(offsets)
        short_ids = np.flatnonzero(failed & (lengths <= _SHORT_WORD_LENGTH))
        parts = [(tokens[~failed[word_ids]], word_ids[~failed[word_ids]])]
        parts += self._merge_together(
            symbols[concat_ranges(offsets[short_ids], lengths[short_ids])],
            np.repeat(short_ids, lengths[short_ids]),
        )
        for long_id in np.flatnonzero(failed & (lengths > _SHORT_WORD_LENGTH)):
            merged = self._merge_alone(symbols[offsets[long_id] : offsets[long_id + 1]])
            parts.append((merged, np.full(len(merged), long_id)))
        tokens, word_ids = map(np.concatenate, zip(*parts))
        return tokens[np.argsort(word_ids, kind="stable")], lengths_to_offsets(
            np.bincount(word_ids, minlength=len(lengths))
        )

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match, and return the tokens and the word index of each."""
        matches = np.full(len(symbols), -1)
        match_ends = np.zeros(len(symbols), np.int64)
        start, end = offsets[:-1], offsets[1:]
        while (unfinished := start < end).any():
            start, end = start[unfinished], end[unfinished]
            match_start = start
            pos = start
            limit = end
            node = np.zeros(len(start), np.int64)
            while len(match_start):
                node = self._child(node, symbols[pos])
                pos = pos + 1
                token = self._token_at[node]
                found = np.flatnonzero(token >= 0)
                matches[match_start[found]], match_ends[match_start[found]] = (
                    token[found],
                    pos[found],
                )
                active = np.flatnonzero((node > 0) & (pos < limit))
                match_start = match_start[active]
                pos = pos[active]
                limit = limit[active]
                node = node[active]
            start = match_ends[start]
        return matches[matches >= 0], offsets_to_row_indices(offsets)[matches >= 0]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Check for each token pair that no merge (ranked below ``rank_limit``, if given) would cross its boundary.

        The merges that produced the tokens are undone in reverse order. At each step, the two parts adjacent to the
        boundary must have no rule that takes priority over the undone merge. Rank ties are resolved left to right.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        rank_limit = (
            np.full(len(left), self._never) if rank_limit is None else rank_limit
        )
        while len(pair_ids):
            has_conflict = self._rank(left, right) < rank_limit
            is_compatible[pair_ids[has_conflict]] = False
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            undo_left = left_rank > right_rank
            active = np.flatnonzero(~has_conflict & (undo_left | (right_rank >= 0)))
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            undo_rank = np.maximum(left_rank, right_rank)[active]
            undo_left = undo_left[active]
            left = np.where(undo_left, self._right[undo_rank], left[active])
            right = np.where(undo_left, right[active], self._left[undo_rank])
            pair_ids = pair_ids[active]
        return is_compatible

    def _merge_together(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply each word's lowest-rank merge until none remain, and return (tokens, word_ids) in completion order."""
        finished = []
        ranks = np.full(len(tokens), self._never)
        stale = np.arange(len(tokens))
        while len(tokens):
            ranks[stale] = self._never
            stale = stale[~np.append(run_start_mask(word_ids)[1:], True)[stale]]
            ranks[stale] = self._rank(tokens[stale], tokens[stale + 1])
            offsets = run_offsets(word_ids)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(tokens)), offsets[:-1]
            )
            has_merge = best >> 32 < self._never
            keep = np.repeat(has_merge, np.diff(offsets))
            finished.append((tokens[~keep], word_ids[~keep]))

            pos = best[has_merge] & 0xFFFFFFFF
            tokens[pos] = self._result[ranks[pos]]
            keep[pos + 1] = False
            dirty = np.zeros(len(tokens), bool)
            dirty[pos] = dirty[pos - 1] = True
            keep = np.flatnonzero(keep)
            tokens = tokens[keep]
            word_ids = word_ids[keep]
            ranks = ranks[keep]
            stale = np.flatnonzero(dirty[keep])
        return finished

    def _merge_alone(self, symbols: np.ndarray) -> np.ndarray:
        """Merge a single word using a priority queue over a doubly linked list."""
        size, tokens = len(symbols), symbols.tolist()
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), self._never]
        queue = sorted(
            rank * size + pos for pos, rank in enumerate(ranks) if rank < self._never
        )
        while queue:
            rank, pos = divmod(heapq.heappop(queue), size)
            if rank != ranks[pos]:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed] = int(self._result[rank]), -1
            ranks[pos] = ranks[removed] = self._never
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    ranks[left] = int(self._rank(tokens[left], tokens[next_pos[left]]))
                    if ranks[left] < self._never:
                        heapq.heappush(queue, ranks[left] * size + left)
        return np.array([token for token in tokens if token >= 0])
