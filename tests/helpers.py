"""Small hand-built graphs and plain-Python reference answers for the tests."""

from __future__ import annotations

import collections
import datetime
import decimal

NODE_SCHEMA = ("node_id bigint, label string, name string, countries string, incorporation_date string, "
               "inactivation_date string, jurisdiction string")
EDGE_SCHEMA = "src bigint, dst bigint, rel_type string"


def norm(v):
    """A comparable form of a collected value."""
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def bag(values):
    return collections.Counter(values)


def adjacency(node_ids, edges):
    """Undirected neighbour sets over edges whose two ends are nodes, loops dropped."""
    ids = set(node_ids)
    adj = collections.defaultdict(set)
    for s, t in edges:
        if s in ids and t in ids and s != t:
            adj[s].add(t)
            adj[t].add(s)
    return adj


def distances(adj, start):
    d = {start: 0}
    queue = collections.deque([start])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in d:
                d[v] = d[u] + 1
                queue.append(v)
    return d


def smallest_shortest_paths(adj, starts, ends):
    """``{(s, t): node_ids}``: fewest hops, then the smallest id list, by greedy descent."""
    out = {}
    for t in ends:
        d = distances(adj, t)
        for s in starts:
            if s == t or s not in d:
                continue
            path = [s]
            while path[-1] != t:
                x = path[-1]
                path.append(min(y for y in adj[x] if d.get(y) == d[x] - 1))
            out[(s, t)] = tuple(path)
    return out


def all_smallest_paths(adj, starts, ends):
    """The same answer by enumerating every shortest path (for tiny graphs)."""
    out = {}
    for s in starts:
        d = distances(adj, s)
        for t in ends:
            if s == t or t not in d:
                continue
            paths = [[s]]
            for _ in range(d[t]):
                paths = [p + [y] for p in paths for y in adj[p[-1]] if d.get(y) == len(p)]
            out[(s, t)] = min(tuple(p) for p in paths if p[-1] == t)
    return out


def components(node_ids, adj):
    comp = {}
    for n in sorted(node_ids):
        if n not in comp:
            for v in distances(adj, n):
                comp[v] = n
    return comp
