"""Finding the documents that a regular expression can match through an index of trigrams.

Each match of ``(password|token)=`` holds all trigrams of "password=" or all of
"token=". Such conditions are read off a pattern, and the lists of documents
that hold these trigrams are intersected. What is left are candidates: they may
match, all others cannot. Trigrams are taken in lower case, so one index serves
patterns with and without regard to case.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import _parser as parse_tree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A list of clauses. In each clause, all trigrams of one alternative occur in every text that matches.
Clauses = list[set[frozenset[str]]]

# The most strings a part of a pattern may stand for before it counts as open.
MAX_STRINGS = 64
REPEATS = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")


def _joined(left: set[str], right: set[str]) -> set[str] | None:
    return {a + b for a, b in product(left, right)} if len(left) * len(right) <= MAX_STRINGS else None


def _strings(items) -> set[str] | None:
    """Every string that a part of a pattern matches, in lower case; None if they are too many to list."""
    found: set[str] | None = {""}
    for op, arg in items:
        kind = str(op)
        if kind == "LITERAL":
            more = {chr(arg).lower()}
        elif kind == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            more = {chr(c).lower() for _, c in arg}
        elif kind == "SUBPATTERN":
            more = _strings(arg[-1])
        elif kind == "BRANCH":
            parts = [_strings(branch) for branch in arg[1]]
            more = None if None in parts else set().union(*parts)
        elif kind in REPEATS and arg[1] <= 3:
            one, more = _strings(arg[2]), set()
            for times in range(arg[0], arg[1] + 1):
                repeated = reduce(lambda a, _: a and one and _joined(a, one), range(times), {""})
                more = None if more is None or not repeated else more | repeated
        elif kind == "AT":
            more = {""}
        else:
            more = None
        found = _joined(found, more) if more else None
        if not found:
            return None
    return found


def _clause(strings: set[str]) -> Clauses:
    """The clause that says that one of ``strings`` occurs; none if one of them is too short to tell."""
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    return [] if frozenset() in sets else [{s for s in sets if not any(other < s for other in sets)}]


def _clauses(items) -> Clauses:
    clauses, run = [], {""}
    for op, arg in items:
        strings = _strings([(op, arg)])
        longer = _joined(run, strings) if strings else None
        if longer:
            run = longer
            continue
        clauses += _clause(run)
        run = strings or {""}
        kind = str(op)
        if strings:
            continue
        if kind == "SUBPATTERN":
            clauses += _clauses(arg[-1])
        elif kind in REPEATS and arg[0] > 0:
            clauses += _clauses(arg[2])
        elif kind == "BRANCH":
            branches = [_clauses(branch) for branch in arg[1]]
            if all(branches):
                clauses.append(set().union(*(b[0] for b in branches)))
    return clauses + _clause(run)


def trigram_clauses(pattern: str) -> Clauses:
    """What a text must hold to match ``pattern``; no clause if any text might."""
    return _clauses(parse_tree.parse(pattern))


def trigrams_of(clauses: Clauses) -> set[str]:
    return {t for clause in clauses for alternative in clause for t in alternative}


def postings(docs: DataFrame, key: str, trigrams: set[str]) -> DataFrame:
    """The index: one row (``trigram``, ``key``) for each document of ``docs`` and each of ``trigrams`` in its text.

    Only trigrams that some pattern asks for are indexed, so the index is much
    smaller than the texts.
    """
    lower = docs.select(key, F.lower("text").alias("lower"))
    held = F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in sorted(trigrams)])
    return lower.select(key, F.explode(F.array_compact(held)).alias("trigram"))


def candidates(index: DataFrame, key: str, patterns: dict[str, Clauses]) -> DataFrame:
    """``key`` and ``names``: documents that hold what some of the ``patterns`` require, and the names of those."""
    def holds(trigram: str) -> Column:
        return F.array_contains("held", trigram)

    def meets(clauses: Clauses) -> Column:
        return reduce(Column.__and__, [reduce(Column.__or__, [reduce(Column.__and__, map(holds, sorted(alternative)))
                                                            for alternative in clause]) for clause in clauses])

    lists = index.groupBy(key).agg(F.collect_set("trigram").alias("held"))
    names = F.array_compact(F.array(*[F.when(meets(c), F.lit(name)) for name, c in patterns.items()]))
    return lists.select(key, names.alias("names")).where(F.size("names") > 0)
