from tidewater.operators.chains import resolve_chains


def brute_force(edges):
    out = {}
    for start in edges:
        seen, node, steps, complete = {start}, start, 0, True
        while True:
            nxt = edges[node]
            if nxt is None or nxt == node:
                break
            if nxt not in edges:
                complete = False
                break
            if nxt in seen:
                node, steps, complete = None, None, False
                break
            seen.add(nxt)
            node, steps = nxt, steps + 1
        out[start] = (node, steps, complete)
    return out


def test_chains_match_brute_force(spark):
    # self-billing roots, a two-level chain, a missing parent, a cycle and a tail into it
    edges = {1: 1, 2: 1, 3: 2, 4: 3, 5: 99, 6: 7, 7: 6, 8: 6, 9: None, 10: 9, 11: 5}
    df = spark.createDataFrame(list(edges.items()), "id bigint, nxt bigint")
    got = {r.id: (r.end_id, r.steps, r.complete) for r in resolve_chains(df, "id", "nxt").collect()}
    assert got == brute_force(edges)


def test_a_node_naming_itself_can_be_a_cycle(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, None), (4, 3)], "id bigint, nxt bigint")
    got = {r.id: (r.end_id, r.steps, r.complete) for r in resolve_chains(df, "id", "nxt", self_ends=False).collect()}
    assert got == {1: (None, None, False), 2: (None, None, False), 3: (3, 0, True), 4: (3, 1, True)}
