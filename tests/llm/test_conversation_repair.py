"""Repairs against a search of all edits. All turns are made up."""

import random
import re
from collections import defaultdict
from functools import lru_cache

from picoseq.llm import conversation_repair
from picoseq.llm.conversation_repair import find_repairs, lightest, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault int"


def plain_faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if re.search(r"[^\x20\x09-\x0D]", text[::-1])[0] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def plain_edits(initials, faults):
    """The least (cost, edits) over all ways, by trying every edit in every place."""

    @lru_cache(None)
    def rest(at, roles, inserted):
        if not re.fullmatch("s?(ua)*u?", roles):
            return []
        found = []
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((0, ""))
        if inserted < 3:
            found += [(2 + c, "I" + e) for r in "ua" for c, e in rest(at, roles + r, inserted + 1)]
        if at < len(initials):
            found += [(3 + c, "D" + e) for c, e in rest(at + 1, roles, 0)]
            if faults[at] not in ("blank", "duplicate"):
                more = faults[at] == "truncated"
                found += [(2 + more + c, "R" + e) for r in "ua" for c, e in rest(at + 1, roles + r, 0)]
                if initials[at]:
                    found += [(more + c, "K" + e) for c, e in rest(at + 1, roles + initials[at], 0)]
        return [min(found)] if found else []

    return rest(0, "", 0)[0]


def test_lightest_edits_match_a_search_of_all(monkeypatch):
    rng = random.Random(2)
    for _ in range(1500):
        initials = rng.choices(["s", "u", "a", "x", ""], [1, 4, 4, 1, 0.3], k=rng.randint(0, 7))
        faults = rng.choices([None, "blank", "duplicate", "truncated"], [6, 1, 1, 2], k=len(initials))
        want = plain_edits(tuple(initials), tuple(faults))
        assert list(lightest(list(zip(initials, faults)), {"": (0, "")}, True).values()) == [want]
        for chunk in (1, 2, 3):
            monkeypatch.setattr(conversation_repair, "CHUNK", chunk)
            got = conversation_repair.repair((None, i, f) for i, f in zip(initials, faults))
            assert (got["cost"], got["audit"]) == want


def test_conversations(spark):
    rng = random.Random(4)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", ("user", "assistant")[turn % 2], "system", None])
            text = rng.choice(["Yes.", "No!", "Why?\n", "and", "", None, " \n", f"Turn {turn}.", "é."])
            rows += [(conv, rng.choice([turn, turn, turn, turn + 3, None]), role, text, 1)] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = find_repairs(turns).cache()
    mended = defaultdict(list)
    for r in sorted(repaired_turns(turns, repairs).collect(), key=lambda r: r.step):
        mended[r.conv_id].append((r.step, r.role, r.text))
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    found = {r.conv_id: r for r in repairs.collect()}
    assert found.keys() == own.keys() and len(found) == repairs.count()
    for conv, turns in own.items():
        turns.sort()
        r, roles = found[conv], [(role, text) for *_, role, text in turns]
        faults = plain_faults(roles)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        initials = tuple(role[:1] for role, _ in roles)
        assert r.illegal == sum(x + y not in ("su", "ua", "au") for x, y in zip(initials, initials[1:]))
        numbers = {turn for known, turn, *_ in turns if known}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (r.cost, r.audit) == plain_edits(initials, tuple(faults))
        assert [step for step, *_ in mended[conv]] == list(range(len(mended[conv])))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in mended[conv]))
        kept = [t for e, t in zip(r.audit.replace("I", ""), roles) if e in "KR"]
        assert [text for _, _, text in mended[conv] if text] == [text for _, text in kept if text]


def test_long_conversation_and_none(spark):
    turns = spark.range(5000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "id || '.' text")
    row = find_repairs(turns).first()
    assert (row.cost, row.audit, row.gaps) == (0, "K" * 5000, 0)
    assert repaired_turns(turns, find_repairs(turns)).count() == 5000
    assert find_repairs(turns.limit(0)).collect() == []
