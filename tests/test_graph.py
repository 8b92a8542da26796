"""Connected components agree with a union-find over the same memberships.

Memberships are made up for the tests; key "hot" is shared by many entities.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vaultflow.operators.graph import connected_components


def _union_find(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for e, k in links:
        by_key.setdefault(k, []).append(e)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for i in ids:
        comps.setdefault(find(i), []).append(i)
    return {i: min(group) for group in comps.values() for i in group}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.one_of(st.just("hot"), st.sampled_from([f"k{i}" for i in range(25)]))),
        max_size=80,
    )
)
def test_components_match_union_find(spark, links):
    ids = sorted({e for e, _ in links} | set(range(0, 45, 3)))
    entities = spark.createDataFrame([(i,) for i in ids], "id long")
    memberships = spark.createDataFrame(links, "id long, key string")
    got = {r["id"]: r["component"] for r in connected_components(spark, entities, memberships).collect()}
    assert got == _union_find(ids, links)


def test_long_chain_is_one_component(spark):
    """300 entities, each sharing one key with the next, are one component."""
    entities = spark.createDataFrame([(i,) for i in range(300)], "id long")
    links = spark.createDataFrame([(i + d, f"k{i}") for i in range(299) for d in (0, 1)], "id long, key string")
    got = connected_components(spark, entities, links).collect()
    assert len(got) == 300 and {r["component"] for r in got} == {0}
