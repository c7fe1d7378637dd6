"""Brute-force Python reference implementations of the operators, not intended to scale."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, cycle

from tests.llm.corpus import TO_LOWER, split_lowercase_words, split_words


def compute_text_metrics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def remove_repeated_lines(
    docs: list[tuple[int | None, str]],
) -> list[tuple[int | None, str]]:
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(TO_LOWER)

    ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in text.split("\n"):
            ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids - {None})
        for line, ids in ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    return [
        (
            i,
            "\n".join(
                line
                for line in text.split("\n")
                if canonical_ids.get(normalize(line), i) == i
            ),
        )
        for i, text in docs
    ]


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def copy_classes(texts: dict[int, str | None], shingle_size: int) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, linking pairs with Jaccard similarity >= 0.8."""
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and components[a] != components[b]
            and 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap)
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return components


def mix_targets(
    sizes: dict[str | None, int], weights: tuple[int, ...], budget: float, cap: int
) -> dict:
    """Allocate the budget across sources by weight, redistributing the excess until no source exceeds its cap."""
    uncapped_weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(weights))
    )
    targets = {}
    while uncapped_weights:
        rate = (Fraction(budget) * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = [
            source
            for source, weight in uncapped_weights.items()
            if rate * weight > cap * sizes[source]
        ]
        if not capped:
            return targets | {
                source: float(rate * weight)
                for source, weight in uncapped_weights.items()
            }
        for source in capped:
            targets[source] = cap * sizes[source]
            del uncapped_weights[source]
    return targets


def min_substring_edit_distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    costs = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (pattern_word != text_word),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)
