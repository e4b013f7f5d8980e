"""Convert source weights to token quotas, and allocate the tokens of overlapping sources to those quotas.

All functions operate on aggregates per source or membership pattern, never on individual documents.
"""

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of times the per-token cost increases during one pass over a pattern.
COST_STEPS_PER_PASS = 16


def allocate_quotas(
    budget: float, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate ``budget`` by weight across the sources in ``caps``, redistributing any excess over a cap by weight."""
    quotas = dict.fromkeys(caps, 0.0)
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        quota = min(
            caps[source], remaining_budget * positive_weights[source] / remaining_weight
        )
        quotas[source] = float(quota)
        remaining_budget = remaining_budget - quota
        remaining_weight = remaining_weight - positive_weights[source]
    return quotas


def route_tokens(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter]:
    """Solve min-cost max-flow from patterns to their sources and return each source's token counts by pattern.

    A pattern supplies up to ``max_repeats`` times its size, along parallel arcs whose cost per token
    is 1, 2, 3 and so on. The total cost is thus convex in repetition, and no pattern is repeated while
    a less used one could replace it. All other arcs have zero cost, so the shortest augmenting path always starts
    on the cheapest arc with residual capacity, and successive shortest paths need only a breadth-first search.
    """
    flow = {source: Counter() for source in quotas}
    unmet_quotas = dict(quotas)
    supplied = Counter()
    blocked_sources = set()
    for cost in range(1, max_repeats * COST_STEPS_PER_PASS + 1):
        for pattern, size in pattern_sizes.items():
            supply = size * cost // COST_STEPS_PER_PASS
            while supplied[pattern] < supply and (
                path := _find_augmenting_path(
                    pattern, flow, unmet_quotas, blocked_sources
                )
            ):
                reverse_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                sink = path[-1][1]
                bottleneck = min(
                    supply - supplied[pattern],
                    unmet_quotas[sink],
                    *(flow[source][supplier] for supplier, source in reverse_arcs),
                )
                for supplier, source in path:
                    flow[source][supplier] += bottleneck
                for supplier, source in reverse_arcs:
                    flow[source][supplier] -= bottleneck
                supplied[pattern] += bottleneck
                unmet_quotas[sink] -= bottleneck
    return {source: +tokens for source, tokens in flow.items()}


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Counter],
    unmet_quotas: Mapping[Source, int],
    blocked_sources: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find a path from ``start`` to a source with unmet quota, following reverse arcs out of saturated sources.

    If no path exists, none can appear later, so the visited sources are added to ``blocked_sources``.
    """
    queue, visited = deque([(start, [])]), set()
    while queue:
        pattern, path = queue.popleft()
        for source in pattern:
            if source not in visited and source not in blocked_sources:
                visited.add(source)
                extended_path = [*path, (pattern, source)]
                if unmet_quotas[source]:
                    return extended_path
                queue.extend(
                    (supplier, extended_path)
                    for supplier, tokens in flow[source].items()
                    if tokens
                )
    blocked_sources |= visited
    return []
