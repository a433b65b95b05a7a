"""Fingerprints of documents that add up.

A text is a multiset of passages: its lines, cut after sentences and after about
every eighth word, which the hash of the word decides. An edit so changes only the
passages around it, even in a short text of one sentence. Each passage hashes to
a wide vector of 0 and 1, and a document's fingerprint is the sum of its
passages' vectors, each lane modulo 2**20, led by the number of passages.
So the order of passages doesn't matter, equal texts have equal fingerprints,
and inserting or deleting a passage adds or subtracts its vector. As the lanes
are independent, the angle between two fingerprints tells how much of two
documents is the same.

Edge cases: a null text counts as empty; an empty text is one empty passage;
documents of more than 2**20 passages wrap around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTENCE_END = r"\n|(?<=[.!?]) "
WORDS_PER_PASSAGE = 8
LANE_MASK = (1 << 20) - 1
# Three lanes share a 64-bit integer while they are summed; the bit above each takes its carry.
SPACED = sum(1 << 21 * i for i in range(3))
PACKED_MASK = LANE_MASK * SPACED
HASHES, SHIFTS = 2, 21
LANES = HASHES * SHIFTS * 3


def _passages(text: Column) -> Column:
    """The passages of ``text``, none of which depends on the sentences around it."""
    def marked(word: Column) -> Column:
        # A sentence holds no line break, so one can mark the words to cut after.
        return F.when(F.xxhash64(word) % WORDS_PER_PASSAGE == 0, F.concat(word, F.lit("\n"))).otherwise(word)

    return F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), SENTENCE_END), lambda sentence: F.split(
        F.array_join(F.transform(F.split(sentence, " "), marked), " "), "\n ")))


def _packed_sum(text: Column) -> Column:
    """Lanes of all passages, three to an integer; the last integer counts passages."""
    passages = F.transform(_passages(text), lambda p: F.array(*[F.xxhash64(p, F.lit(seed)) for seed in range(HASHES)]))

    def add(total: Column, hashes: Column) -> Column:
        lanes = [(total[h * SHIFTS + s] + F.shiftrightunsigned(hashes[h], s).bitwiseAND(SPACED)).bitwiseAND(PACKED_MASK)
                 for h in range(HASHES) for s in range(SHIFTS)]
        return F.array(*lanes, (total[HASHES * SHIFTS] + 1).bitwiseAND(LANE_MASK))

    return F.aggregate(passages, F.array_repeat(F.lit(0).cast("bigint"), HASHES * SHIFTS + 1), add)


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text``: the number of passages and 126 lanes, as array<int>."""
    def unpacked(packed: Column) -> Column:
        return F.array(*[F.shiftright(packed, 21 * i).bitwiseAND(LANE_MASK).cast("int") for i in range(3)])

    # The count has one lane only: the two above it are 0 and are cut off.
    return F.transform(F.array(_packed_sum(text)), lambda total: F.concat(
        F.array(total[HASHES * SHIFTS].cast("int")),
        F.flatten(F.transform(F.slice(total, 1, HASHES * SHIFTS), unpacked))))[0]


def add(a: Column, b: Column) -> Column:
    """The fingerprint of all passages of both: inserts ``b`` into ``a``."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(LANE_MASK))


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint without the passages of ``b``: deletes ``b`` from ``a``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(LANE_MASK))


def as_text(vector: Column) -> Column:
    return F.array_join(F.transform(vector, lambda x: F.lower(F.lpad(F.hex(x), 5, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints' documents are, from 0 to 1 (equal).

    The cosine of the passages' counts, estimated within about 0.09.
    """
    half = 1 << 19

    def centred(vector: Column) -> Column:
        # Twice a lane less the count is a sum of +1 and -1, with mean 0 for unrelated passages.
        return F.transform(F.slice(vector, 2, LANES), lambda x: (
            F.pmod(2 * x - vector[0] + half, F.lit(2 * half)) - half).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda u, v: u * v), F.lit(0.0), lambda s, v: s + v)

    pair = F.array(F.struct(centred(a).alias("x"), centred(b).alias("y")))
    cosine = F.transform(pair, lambda p: dot(p["x"], p["y"]) / F.greatest(
        F.sqrt(dot(p["x"], p["x"])) * F.sqrt(dot(p["y"], p["y"])), F.lit(1e-9)))[0]
    return F.when(a == b, 1.0).otherwise(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(0.0)))
