"""Finding secrets in documents: assigned passwords and tokens, access keys, private keys.

Each rule is a regular expression. The trigrams that its matches must hold are
read off it and looked up in an inverted index; only the documents found there
are searched. A rule without such trigrams, such as one for runs of hexadecimal
digits, reads every text. All of it is DataFrame operations.

Edge cases: a null or empty text has no secrets; rows with a null or repeated
id are searched one by one; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.trigrams import candidates, postings, trigram_clauses, trigrams_of
from tillroll.sources.staging import stage_table
from tillroll.sources.tables import read_parquet_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if its ``group`` has ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


GENERAL_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
]
# Formats that issuers of keys publish.
ISSUER_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"[a-z]://[A-Za-z0-9._~-]{1,64}:[^\s:/@]{6,64}@"),
]
RULES = GENERAL_RULES + ISSUER_RULES
SPANS_TYPE = "array<struct<start:int,rule:int,end:int,kind:string>>"


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """All matches of a rule with their places, which follow from the lengths of matches and of the text between them."""
    def pick(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + F.char_length(match["gap"])
        end = start + F.char_length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(F.char_length(match["checked"]) >= rule.min_chars, F.concat(done["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPANS_TYPE)
    gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(pick(0)))
    matches = F.arrays_zip(gaps.alias("gap"), pick(0).alias("whole"), pick(rule.group).alias("checked"))
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(matches, start, add)["spans"]).otherwise(none)


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans``: start, end and kind of every secret in each whole text, in order.

    Offsets count code points; the end is exclusive. Spans of one kind do not
    overlap; of spans that begin together, the earlier rule's comes first.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Documents of equal key share their candidates, which costs a needless search at most.
    keyed = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    clauses = {r.kind: c for r in rules if (c := trigram_clauses(r.pattern))}
    # Written first, so that Spark knows the size when it chooses how to join.
    found = stage_table(candidates(postings(keyed, "key", trigrams_of(sum(clauses.values(), []))), "key", clauses),
                        "candidates")
    searched = keyed.join(found, "key", "left")
    none = F.array().cast(SPANS_TYPE)
    spans = [_spans(F.col("text"), i, r) if r.kind not in clauses else
             F.when(F.array_contains("names", r.kind), _spans(F.col("text"), i, r)).otherwise(none)
             for i, r in enumerate(rules)]
    return searched.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the general kinds, all spans as text, and a digest of the general ones.

    The secrets themselves are not repeated.
    """
    found = find_secrets(read_parquet_table(spark, folder, "documents"))
    kinds = [r.kind for r in GENERAL_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    return found.select("doc_id", *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in kinds],
                        F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
