"""Part families on small made-up offers, against a plain search over the links."""

import random

from builders import offer, offers_df
from tierscope.operators.families import part_families


def _expected(pairs):
    name = lambda p: p.upper() if p and p.strip() else None
    near = {}
    for a, b in [(name(a), name(b)) for a, b in pairs]:
        for p, other in ((a, b), (b, a)):
            if p:
                near.setdefault(p, set()).update({other} - {None, p})
    out = {}
    for part in near:
        family, todo = {part}, [part]
        while todo:
            new = near[todo.pop()] - family
            family |= new
            todo += new
        out[part] = (min(family), len(family), len(near[part]))
    return out


def test_families_match_plain_search(spark):
    r = random.Random(1)
    pairs = [(f"p{r.randrange(80)}", f"P{r.randrange(80)}") for _ in range(50)]
    pairs += [(f"chain{i:02}", f"chain{i + 1:02}") for i in range(40)] + [(f"leaf{i}", "hub") for i in range(30)]
    pairs += [("alone", "ALONE"), ("half", None), (None, " "), ("", "other"), (None, None), ("a ", "a"), ("a", "a ")]
    rows = [offer(part=a, listed_part=b) for a, b in pairs]
    got = part_families(offers_df(spark, rows + rows[:9]).repartition(4)).collect()
    assert {x.part: (x.family, x.family_size, x.linked_parts) for x in got} == _expected(pairs)
    assert len(got) == len(_expected(pairs))
    assert part_families(offers_df(spark, [])).count() == 0
