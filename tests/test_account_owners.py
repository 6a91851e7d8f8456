"""Suggested owners, against comparing every account with every person."""

import random
import unicodedata

from accessflow.operators.account_owners import suggest_account_owners
from builders import accounts_df, person, persons_df, user


def plain(text):
    decomposed = unicodedata.normalize("NFD", (text or "").lower())
    return "".join(c for c in decomposed if c != " " and unicodedata.category(c) != "Mn")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def suggested(spark, people, accounts):
    rows = suggest_account_owners(persons_df(spark, people), accounts_df(spark, accounts)).collect()
    return {r["id_user"]: (r["evidence"], r["candidates"], r["ExternalId"]) for r in rows}


def test_suggestions_equal_comparing_everyone(spark):
    rng = random.Random(5)
    names = ["".join(rng.choice("aé b") for _ in range(rng.randrange(0, 6))) for _ in range(160)]
    # The made-up accounts all have the first name Ann.
    people = [person(f"P{i}", display=f"Ann{name}" if name else None) for i, name in enumerate(names[:80])]
    accounts = [(user(i, rng.choice([None, "", f"p {i}", "gone"]), last=name), f"X{i}") for i, name in enumerate(names[80:])]

    owned = {u[5].lower() for u, _ in accounts if u[5]}
    free = [p for p in people if p[0].lower() not in owned]
    expected = {}
    for u, ext in accounts:
        name = plain((u[3] or "") + (u[4] or ""))
        numbers = {plain(u[5]), plain(u[2]), plain(ext)} - {""}
        by_kind = {
            "number": [p[0] for p in free if plain(p[0]) in numbers],
            "name": [p[0] for p in free if name and plain(p[1]) == name],
            "similar_name": [p[0] for p in free if name and plain(p[1]) and one_edit(plain(p[1]), name)]}
        kind = next((k for k, found in by_kind.items() if found), None)
        found = by_kind.get(kind, [])
        expected[u[0]] = (kind, len(found), found[0] if len(found) == 1 else None)
    assert {kind for kind, _, _ in expected.values()} == {"number", "name", "similar_name", None}
    assert suggested(spark, people, accounts) == expected


def test_names_match_without_accents_case_and_spaces_and_with_one_edit(spark):
    people = [person("E1", display="Ann de  Boér"), person("E2", display="ANN BERG"), person("E3", display="Ann Berg"),
              person("E4", display="Ann Dam"), person("E5", display=None)]
    accounts = [(user(1, None, last="De Boer"), "X1"), (user(2, None, last="Berg"), "X2"), (user(3, None, last="Damm"), "X3"),
                (user(4, "e 5", last="Dam"), "X4"), (user(5, None, last="Unknown"), "X5"), (user(6, None, last="Bergs"), "X6")]
    assert suggested(spark, people, accounts) == {
        1: ("name", 1, "E1"), 2: ("name", 2, None), 3: ("similar_name", 1, "E4"), 4: ("number", 1, "E5"), 5: (None, 0, None),
        6: ("similar_name", 2, None)}
