"""Title families and employer drift against a plain restatement."""

import os
import re
from collections import Counter, defaultdict

from talentflow.plans.modelling import employer_skill_drift, marts_of, title_family_demand


def test_against_plain_python(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    m = marts_of(spark, root)
    facts = {r["posting_sk"]: r for r in m.fct_postings.collect()}
    skills = defaultdict(set)
    for r in m.fct_posting_skills.collect():
        skills[r["posting_sk"]].add(r["skill_name"])
    families = defaultdict(list)
    for key, r in facts.items():
        title = r["title"].lower()
        families[next((f for f in ("platform", "scientist", "analyst", "engineer") if re.search(rf"(?<![^\W_]){f}", title)), "other")].append(key)
    got = {r["title_family"]: (r["postings"], r["top_skills"]) for r in title_family_demand(spark, root).collect()}
    counts = {f: Counter(s for k in keys for s in skills[k]) for f, keys in families.items()}
    assert got == {f: (len(keys), [s for s, _ in sorted(counts[f].items(), key=lambda x: (-x[1], x[0]))[:5]]) for f, keys in families.items()}

    employers = defaultdict(list)
    for r in facts.values():
        if r["company_sk"] and r["posted_at"]:
            employers[r["company_sk"]].append((r["posted_at"], r["source_id"], r["posting_sk"]))
    want = {}
    for company, rows in employers.items():
        rows.sort()
        early, late = ({"n": Counter(s for *_, k in part for s in skills[k])}["n"] for part in (rows[:len(rows) // 2], rows[len(rows) // 2:]))
        if len(rows) > 1:
            want |= {(company, s): ("gained", late[s]) for s in late.keys() - early} | {(company, s): ("dropped", early[s]) for s in early.keys() - late}
    assert {(r["company_sk"], r["skill_name"]): (r["change"], r["postings"]) for r in employer_skill_drift(spark, root).collect()} == want
