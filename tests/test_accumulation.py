"""Exposure per postal code against a plain-Python count."""

from collections import defaultdict

from coverlake.plans import audits, reports


def test_accumulation_adds_up(spark, small):
    exposure = reports.cat_exposure(spark, small).collect()
    groups = defaultdict(list)
    for r in exposure:
        groups[(r.garage_postal or "").strip(" ") or None].append(r)
    found = {r.postal_code: r for r in audits.cat_accumulation(spark, small).collect()}
    assert found.keys() == groups.keys() and found
    for postal, rows in groups.items():
        streets, policies = defaultdict(set), defaultdict(int)
        for r in rows:
            _, _, name = (r.garage_street or "").strip(" ").partition(" ")
            if name.strip(" "):
                streets[name.strip(" ").upper()].add((r.policy_number, r.unit_id))
            policies[r.policy_number] += r.annual_premium
        densest = min(streets, key=lambda s: (-len(streets[s]), s), default=None)
        assert tuple(found[postal])[1:] == (
            len({(r.policy_number, r.unit_id) for r in rows}), len(policies), sum(policies.values()), len(streets),
            densest, len(streets[densest]) if densest else 0, max(policies.values()))
