"""Parent-chain roll-ups against a brute-force walk, with loops and dangling parents."""

from martkit.operators.hierarchy import resolve_roots
from martkit.plans.reports import account_hierarchy_rollup, issue_tree_rollup


def brute_roots(edges):
    nodes = dict(edges)
    out = {}
    for node in nodes:
        seen, cur, depth = {node}, node, 0
        while True:
            parent = nodes.get(cur)
            if parent is None or parent not in nodes:
                out[node] = (cur, depth)
                break
            if parent in seen:
                out[node] = (None, None)
                break
            seen.add(parent)
            cur, depth = parent, depth + 1
    return out


def test_resolve_roots_matches_a_walk(spark):
    edges = [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "zz"), ("f", "e"),
             ("g", "h"), ("h", "g"), ("i", "g"), ("j", "j"), ("k", "a")]
    chain = [(f"n{i}", f"n{i - 1}" if i else None) for i in range(40)]
    edges += chain
    df = spark.createDataFrame(edges, "node string, parent string")
    got = {r.node: (r.root, r.depth) for r in resolve_roots(df, "node", "parent").collect()}
    assert got == brute_roots(edges)
    assert got["n39"] == ("n0", 39)


def test_account_rollup_skips_loops_and_missing_revenue(spark):
    rows = [("a", None, 10, 80.0), ("b", "a", None, 20.0), ("c", "b", 5, 50.0), ("g", "h", 7, 1.0), ("h", "g", 7, 1.0),
            ("n", None, None, 0.0)]
    table = spark.createDataFrame(rows, "account_id string, parent_account_id string, annual_revenue long, customer_health_score double")
    got = {tuple(r) for r in account_hierarchy_rollup(table).collect()}
    assert got == {("a", 3, 2, 15, 20.0), ("n", 1, 0, None, 0.0)}


def test_issue_rollup_counts_the_subtree(spark):
    rows = [(1, "P-1", None, True, 2), (2, "P-2", 1, False, None), (3, "P-3", 2, False, 3), (4, "P-4", 5, False, 1),
            (5, "P-5", 4, False, 1), (6, "P-6", 99, True, None)]
    table = spark.createDataFrame(
        rows, "issue_id long, issue_key string, parent_issue_id long, is_resolved boolean, time_spent_hours long")
    got = {tuple(r) for r in issue_tree_rollup(table).collect()}
    assert got == {(1, "P-1", 3, 2, 2, 5), (6, "P-6", 1, 0, 0, None)}
