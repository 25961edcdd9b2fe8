"""Approximate and graph results checked against exact or brute-force answers."""

import math
import re
from collections import defaultdict

from enrichlab.plans import reports
from tests.oracle import data_dir, duck


def test_approx_distinct_within_ten_percent(spark):
    d = data_dir("sf0.01")
    exact = {(r[0], r[1]): r[2] for r in duck(d).execute(reports.EXACT_BUYERS_BY_SELLER_SQL).fetchall()}
    got = {(r[0], r[1]): r[2] for r in reports.approx_distinct_buyers_by_seller(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.1 * v, (k, got[k], v)


def test_quantiles_within_rank_tolerance(spark):
    d = data_dir("sf0.01")
    vols = defaultdict(list)
    for seg, v in duck(d).execute(reports.SEGMENT_VOLUMES_SQL).fetchall():
        vols[seg].append(float(v))
    got = {r["segment"]: r for r in reports.approx_volume_quantiles_by_segment(spark, d).collect()}
    assert set(got) == set(vols)
    for seg, values in vols.items():
        values.sort()
        n = len(values)
        assert got[seg]["n_buyers"] == n
        tol = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[seg][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (seg, col)


def _key(spelling):
    digits = re.sub(r"[^0-9]", "", spelling or "")
    return digits.zfill(14) if 1 <= len(digits) <= 14 else None


def test_contact_groups_equal_union_find(spark):
    d = data_dir("sf0.01")
    rows = duck(d).execute("SELECT tax_id, contacts FROM entity_details").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for tax_id, contacts in rows:
        k = _key(tax_id)
        if k is None or contacts is None:
            continue
        for mail in re.findall(r"<([^>]*)>", contacts):
            mail = mail.strip().lower()
            if not mail:
                continue
            find(k)
            if mail in owner:
                parent[find(k)] = find(owner[mail])
            else:
                owner[mail] = k
    members = defaultdict(set)
    for k in parent:
        members[find(k)].add(k)
    want = {}
    for group in members.values():
        if len(group) >= 2:
            for k in group:
                want[k] = (min(group), len(group))
    got = {r["tax_key"]: (r["group_id"], r["group_size"]) for r in reports.contact_groups(spark, d).collect()}
    assert got == want
