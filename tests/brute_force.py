"""Brute-force reference implementations for verifying the operators."""

from collections.abc import Iterable


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def connected_sets(edges: Iterable[tuple]) -> list[list]:
    """Return the connected components as sorted node lists, in ascending order."""
    components: list[set] = []
    for edge in edges:
        merged = set(edge).union(
            *(nodes for nodes in components if not nodes.isdisjoint(edge))
        )
        components = [nodes for nodes in components if nodes.isdisjoint(edge)] + [
            merged
        ]
    return sorted(map(sorted, components))
