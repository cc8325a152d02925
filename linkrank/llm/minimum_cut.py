"""Two-way labelling of a few nodes by minimum cut."""

from __future__ import annotations

from collections import deque


def label(yes: list[float], no: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels with the lowest total cost: a node labelled true costs ``no``, one
    labelled false costs ``yes``, and an edge between unlike labels its weight.
    Among equal costs, fewer nodes are true.

    A node whose own costs differ by more than its edges weigh is settled at
    once, and so may its neighbours be after it; only what is left needs a flow.
    """
    lean = [a - b for a, b in zip(yes, no)]
    near: list[dict[int, float]] = [{} for _ in lean]
    for (a, b), weight in edges.items():
        if a != b:
            near[a][b] = near[a].get(b, 0.0) + weight
            near[b][a] = near[b].get(a, 0.0) + weight
    result: list[bool | None] = [None] * len(lean)
    todo = deque(range(len(lean)))
    while todo:
        node = todo.popleft()
        if result[node] is None and abs(lean[node]) > sum(near[node].values()):
            result[node] = lean[node] > 0
            for other, weight in near[node].items():
                del near[other][node]
                lean[other] += weight if result[node] else -weight
                todo.append(other)
            near[node] = {}
    left = [node for node, known in enumerate(result) if known is None]
    if left:
        reached = _source_side(left, lean, near)
        for node in left:
            result[node] = node in reached
    return result


def _source_side(nodes: list[int], lean: list[float], near: list[dict[int, float]]) -> set[int]:
    """Nodes that the source still reaches when no more flow fits: each path
    found is the shortest, so their number doesn't depend on the capacities."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {source: {}, sink: {}}
    for node in nodes:
        room[node] = dict(near[node])
        room[node][sink] = max(-lean[node], 0.0)
        room[source][node] = max(lean[node], 0.0)
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            node = queue.popleft()
            for other, free in room[node].items():
                if free > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        if sink not in came:
            return came.keys() - {source}
        path, node = [], sink
        while node != source:
            path.append((came[node], node))
            node = came[node]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] = room[b].get(a, 0.0) + flow
