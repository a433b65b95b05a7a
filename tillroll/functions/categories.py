"""Product categories from description keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category keyword rules, in priority order: a description takes the first
# category with any keyword occurring anywhere in its lower-cased text.
CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Gift", ("gift", "set", "box", "christmas", "holiday")),
    ("Kitchen", ("kitchen", "cook", "bake", "spoon", "fork", "knife", "plate", "cup", "kettle", "jar", "bottle")),
    ("Garden", ("garden", "outdoor", "plant", "flower", "seed")),
    ("Decoration", ("decor", "decoration", "ornament", "candle", "frame", "sign", "holder")),
    ("Storage", ("box", "bag", "storage", "basket", "tin", "case")),
    ("Bathroom", ("bath", "shower", "soap", "towel")),
    ("Clothing", ("bag", "hat", "scarf", "shirt", "cloth")),
    ("Toys", ("toy", "game", "play", "puzzle")),
    ("Stationery", ("paper", "card", "pen", "pencil", "tape", "notebook")),
    ("Food", ("coffee", "tea", "chocolate", "cake", "food", "drink")),
)
UNKNOWN = "Unknown"
OTHER = "Other"


def category_of(description: Column,
                rules: Sequence[tuple[str, Sequence[str]]] = CATEGORY_RULES,
                lowered: Column | None = None) -> Column:
    """First matching category of a description; 'Unknown' for NULL or 'Unknown'.

    Keywords are plain substrings (no word boundaries) matched with
    ``contains`` on the lower-cased text, so the whole test stays a native
    expression inside whole-stage code generation. Pass ``lowered`` when the
    lower-cased text is already a column.
    """
    if lowered is None:
        lowered = F.lower(description)
    expr = F.when(description.isNull() | (description == F.lit(UNKNOWN)), F.lit(UNKNOWN))
    for label, words in rules:
        hit = F.lit(False)
        for word in words:
            hit = hit | lowered.contains(word)
        expr = expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(OTHER))
