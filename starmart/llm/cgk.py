"""A locality-sensitive hashing (LSH) index for edit distance between word sequences.

Uses the embedding of Chakraborty, Goldenberg and Koucký (STOC 2016). A random walk over a sequence emits the current
word at every step, and advances on a coin flip determined by the step and that word. Two walks misaligned by an edit
soon resynchronize, so a small edit distance becomes a small Hamming distance. As in Zhang and Zhang's EmbedJoin
(KDD 2017), each hash table keys a window by the words emitted at a few sampled steps, and tables with new coin flips
and steps are added until the target recall is reached.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starmart.llm.batches import extend_hash, sizes_to_offsets, concat_ranges

# Window sizes in words. Each item is matched using the largest size that does not exceed its length.
WINDOW_SIZES = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64])
SAMPLED_STEPS = 4

# Recall is estimated per window size on this many item copies, each with the maximum number of edits allowed.
TRIAL_COPIES = 1000
MAX_TABLES = 500

# Slots per key in each table's prefix filter, which prunes walks early if they cannot match any key.
FLAGS_PER_KEY = 32
MIN_FLAGS = 2**14


class Candidates(NamedTuple):
    """Hash collisions: the word at ``position`` in the text may align with word ``offset`` of ``item``."""

    item: np.ndarray
    offset: np.ndarray
    position: np.ndarray


@dataclass(frozen=True)
class Walk:
    """Parameters of one random walk: a hash multiplier for each step's coin flip, and the sampled steps."""

    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, window: int, rng: np.random.Generator) -> "Walk":
        """Draw a walk, sampling one step per equal-length interval. A walk takes two steps per word on average."""
        steps = np.arange(2 * window - 1)
        intervals = np.array_split(steps, min(SAMPLED_STEPS, (window + 1) // 2))
        coins = rng.integers(2**64, size=len(steps), dtype=np.uint64) | np.uint64(1)
        return cls(coins, np.array([rng.choice(interval) for interval in intervals]))

    def legs(self) -> list[np.ndarray]:
        """Return the coin-flip multipliers between each pair of consecutive sampled steps."""
        return np.split(self.coins, self.sampled)[1:-1]


def advance(words: np.ndarray, positions: np.ndarray, coins: np.ndarray) -> np.ndarray:
    """Advance the walks at ``positions`` by one step for each of ``coins`` and return their new positions."""
    positions = positions.copy()
    for coin in coins:
        positions += (
            (words.take(positions, mode="clip") * coin) >> np.uint64(63)
        ).view(np.int64)
    return positions


def _flag_slots(keys: np.ndarray, flags: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(len(flags) - 1)).view(np.int64)


@dataclass(frozen=True)
class HashTable:
    """Sorted hash keys of item windows for one walk, each with its item and the offset of its first sampled word."""

    walk: Walk
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    prefix_flags: np.ndarray

    @classmethod
    def build(
        cls, walk: Walk, words: np.ndarray, bounds: np.ndarray, starts: np.ndarray
    ) -> "HashTable":
        """Index the windows beginning at ``starts``, where ``bounds`` delimits the items in ``words``.

        A window is left to other tables if the walk overruns its item or samples a word twice, which gives a weak key.
        """
        items = np.searchsorted(bounds, starts, side="right") - 1
        path = [advance(words, starts, walk.coins[: walk.sampled[0]])]
        prefixes = [words.take(path[0], mode="clip")]
        for coins in walk.legs():
            path.append(advance(words, path[-1], coins))
            prefixes.append(
                extend_hash(prefixes[-1], words.take(path[-1], mode="clip"))
            )
        valid = np.flatnonzero(
            (np.diff(path, axis=0) > 0).all(axis=0) & (path[-1] < bounds[items + 1])
        )
        valid = valid[np.argsort(prefixes[-1][valid])]

        flags = np.zeros(
            max(MIN_FLAGS, 1 << (len(valid) * FLAGS_PER_KEY).bit_length()), bool
        )
        flags[_flag_slots(np.array(prefixes)[:, valid], flags)] = True
        return cls(
            walk,
            prefixes[-1][valid],
            items[valid],
            (path[0] - bounds[items])[valid],
            flags,
        )

    def probe(self, words: np.ndarray) -> Candidates:
        """Return the hash collisions for all windows of ``words``.

        A window's key depends only on the walk from its first sampled word onwards. One walk is therefore started
        from every word at the first sampled step, and is pruned once its samples are not a prefix of any key.
        """
        starts = np.flatnonzero(
            self.prefix_flags[_flag_slots(words, self.prefix_flags)]
        )
        positions, keys = starts, words[starts]
        for coins in self.walk.legs():
            positions = advance(words, positions, coins)
            keys = extend_hash(keys, words.take(positions, mode="clip"))
            active = np.flatnonzero(
                self.prefix_flags[_flag_slots(keys, self.prefix_flags)]
            )
            starts = starts[active]
            positions = positions[active]
            keys = keys[active]
        lower_bounds = np.searchsorted(self.keys, keys)
        hit_counts = np.searchsorted(self.keys, keys, side="right") - lower_bounds
        entries = concat_ranges(lower_bounds, hit_counts)
        return Candidates(
            self.items[entries], self.offsets[entries], np.repeat(starts, hit_counts)
        )


def build_tables(
    words: np.ndarray,
    bounds: np.ndarray,
    max_edits: np.ndarray,
    target_recall: float,
    seed: int,
) -> Iterator[HashTable]:
    """Yield tables that find all exact item copies, and ``target_recall`` of copies with ``max_edits`` random edits."""
    rng = np.random.default_rng(seed)
    window_sizes = WINDOW_SIZES[
        np.searchsorted(WINDOW_SIZES, np.diff(bounds), side="right") - 1
    ]
    for window in np.unique(window_sizes).tolist():
        items = np.flatnonzero(window_sizes == window)
        last_starts = bounds[items + 1] - window
        starts = np.concatenate(
            [
                [*range(bounds[item], last, window), last]
                for item, last in zip(items, last_starts)
            ]
        )

        source_items = rng.choice(items, TRIAL_COPIES)
        copies = [
            _apply_random_edits(
                words[bounds[item] : bounds[item + 1]], max_edits[item], rng
            )
            for item in source_items
        ]
        trial_words = np.concatenate(copies)
        trial_bounds = sizes_to_offsets([len(copy) for copy in copies])

        found = np.zeros(TRIAL_COPIES, bool)
        unindexed = items
        for _ in range(MAX_TABLES):
            table = HashTable.build(Walk.draw(window, rng), words, bounds, starts)
            if len(table.keys):
                yield table
            collisions = table.probe(trial_words)
            copy_indices = (
                np.searchsorted(trial_bounds, collisions.position, side="right") - 1
            )
            found[copy_indices[source_items[copy_indices] == collisions.item]] = True
            unindexed = np.setdiff1d(unindexed, table.items)
            if found.mean() >= target_recall and not len(unindexed):
                break
        else:
            raise ValueError(
                f"{MAX_TABLES} tables do not reach a recall of {target_recall}; allow fewer edits"
            )


def _apply_random_edits(
    words: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``words`` with ``num_edits`` random deletions, substitutions or insertions."""
    positions = rng.choice(len(words), num_edits, replace=False)
    repeats = np.ones(len(words), np.int64)
    repeats[positions] = rng.integers(3, size=num_edits)
    edited = np.repeat(words, repeats)
    changed = sizes_to_offsets(repeats)[positions[repeats[positions] > 0]]
    edited[changed] = rng.integers(2**64, size=len(changed), dtype=np.uint64)
    return edited
