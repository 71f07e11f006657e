import random

from adscope.operators.components import connected_groups


def test_groups_equal_a_walk_over_the_links(spark):
    draw = random.Random(5)
    rows = [(f"m{draw.randrange(300):03}", f"v{draw.randrange(260)}") for _ in range(320)]
    # A long chain, a value that many members share, members without a value, repeated rows.
    rows += [(f"c{i * 37 % 101:03}", f"c{j}") for i in range(100) for j in (i, i + 1)]
    rows += [(f"h{i:04}", "hot") for i in range(2000)] + [("alone", None), ("aloof", None)] + rows[:50]
    group = {member: member for member, _ in rows}
    changed = True
    while changed:
        least = {}
        for member, value in rows:
            if value is not None:
                least[value] = min(least.get(value, group[member]), group[member])
        after = dict(group)
        for member, value in rows:
            if value is not None:
                after[member] = min(after[member], least[value])
        changed, group = after != group, after
    found = connected_groups(spark.createDataFrame(rows, "member string, value string"), "member", "value").collect()
    assert len(found) == len(group) and {r.member: r.group_id for r in found} == group


def test_no_members_make_no_groups(spark):
    assert connected_groups(spark.createDataFrame([], "member string, value string"), "member", "value").count() == 0
