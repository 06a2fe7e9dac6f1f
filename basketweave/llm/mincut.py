"""Two-way labelling of nodes by a minimum cut."""

from __future__ import annotations

from collections import deque


def minimum_cut(costs: list[tuple[float, float]], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels that minimise the sum of node costs and of the weights of edges between unlike labels.

    ``costs`` has each node's cost of False and of True.  Nodes whose own preference outweighs all their edges
    are settled first, which never changes the minimum; the rest are separated by a maximum flow.
    """
    gain = [no - yes for no, yes in costs]  # what True saves
    near: list[dict[int, float]] = [{} for _ in costs]
    for (i, j), weight in edges.items():
        near[i][j] = near[i].get(j, 0.0) + weight
        near[j][i] = near[j].get(i, 0.0) + weight
    label: list[bool | None] = [None] * len(costs)
    waiting = list(range(len(costs)))
    while waiting:
        i = waiting.pop()
        if label[i] is None and abs(gain[i]) >= sum(near[i].values()):
            label[i] = gain[i] > 0
            for j, weight in near[i].items():
                del near[j][i]
                gain[j] += weight if label[i] else -weight
                waiting.append(j)
            near[i] = {}
    left = [i for i, known in enumerate(label) if known is None]
    if left:
        for i, value in zip(left, _flow(left, gain, near)):
            label[i] = value
    return [bool(x) for x in label]


def _flow(nodes: list[int], gain: list[float], near: list[dict[int, float]]) -> list[bool]:
    """Source side of the cut, by shortest augmenting paths; terminal capacities are the nodes' preferences."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {source: {}, sink: {}} | {i: dict(near[i]) for i in nodes}
    for i in nodes:
        ends = (source, i) if gain[i] > 0 else (i, sink)
        room[ends[0]][ends[1]] = abs(gain[i])
        room[ends[1]].setdefault(ends[0], 0.0)
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            return [i in came for i in nodes]
        path, j = [], sink
        while j != source:
            path.append((came[j], j))
            j = came[j]
        pushed = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= pushed
            room[b][a] = room[b].get(a, 0.0) + pushed
