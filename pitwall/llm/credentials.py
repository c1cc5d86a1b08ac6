"""Find secrets, and weak credentials that only count beside their other parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.spans import SPANS, apart_from, count_of, listed, matches, matches_of
from pitwall.session import materialize

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
)
#: Certain by themselves.
BASE = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]++", "hex": r"[0-9a-f]{32,}+"}

VALID = {
    "assign": lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 8,
    "access": lambda v: F.length(v) >= 16,
    "hex": lambda v: F.lit(True),
}

#: Parts of credentials that ordinary text may hold too: a user name, a mixed token of
#: 20 characters or more, and the address of a service.
WEAK = {
    "user": r"""(?i:user(?:_?name|_?id)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+""",
    "key": r"(?<![A-Za-z0-9+/_=.-])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])(?=[A-Za-z+/_=-]*+[0-9])"
           r"[A-Za-z0-9+/_=-]{20,}+",
    "endpoint": r"""(?:https?|ftps?|s3|jdbc:[a-z]{2,20}|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\x20\x09-\x0D"'<>]++""",
}

ROLES = {"access": "identifier", "user": "identifier", "assign": "secret", "hex": "secret", "key": "secret",
         "endpoint": "endpoint"}
#: Which roles confirm a weak part, and how near they must start, in code points.
CONFIRMED_BY = {"key": ["identifier", "endpoint"], "user": ["secret"]}
SCOPE = 300


def base_spans(text: Column) -> Column:
    """Assigned secrets, access ids and long hex keys of a text, by start."""
    return matches_of(text, BASE, VALID)


def weak_spans(text: Column, base: Column) -> Column:
    """Weak parts that do not overlap a base span."""
    found = F.concat(*(matches(text, F.lit(p), kind, len(BASE) + i) for i, (kind, p) in enumerate(WEAK.items())))
    return apart_from(found, base)


def linked_parts(spotted: DataFrame) -> DataFrame:
    """Weak parts with a complementary part in scope: (of, at, added).

    An interval join of weak parts with the parts that confirm them: both are
    dealt into bins of ``SCOPE`` code points.  A part meets three bins a role, and
    a bin holds at most ``SCOPE`` starts of each kind, however many parts a text
    has.  Parts that overlap do not confirm each other, since they are one string.
    """
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    parts = (
        spotted.where(F.size("weak") > 0)
        .select("id", "version", F.explode(F.concat("base", "weak")).alias("s")).distinct()
        .withColumns({"role": role[F.col("s.kind")], "bin": F.floor(F.col("s.start") / SCOPE)})
    )
    there = (
        parts.groupBy("id", "version", "role", "bin").agg(F.collect_set(F.struct("s.start", "s.end")).alias("others"))
        .select(F.col("id").alias("of"), F.col("version").alias("at"), F.col("role").alias("other"), "others",
                F.explode(F.array(F.col("bin") - 1, F.col("bin"), F.col("bin") + 1)).alias("near"))
    )
    needs = F.create_map(*(x for kind, roles in CONFIRMED_BY.items()
                           for x in (F.lit(kind), F.array(*map(F.lit, roles)))))
    weak = parts.where(F.col("s.kind").isin(list(CONFIRMED_BY)))
    return (
        weak.join(there, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("at"))
                  & (F.col("bin") == F.col("near")))
        .where(F.array_contains(needs[F.col("s.kind")], F.col("other")))
        .where(F.exists("others", lambda o: (F.abs(o["start"] - F.col("s.start")) <= SCOPE)
                        & ((o["end"] <= F.col("s.start")) | (o["start"] >= F.col("s.end")))))
        .groupBy("of", "at").agg(F.collect_set("s").alias("added"))
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text.

    A weak token counts only if an identifier or an endpoint starts within
    ``SCOPE`` code points of it in the same text, a user name only near a secret.
    Returns one row per input row: ``id_col``; counts ``n_assign``, ``n_access`` and
    ``n_hex``; ``base_sha256``, the hash of the listed base spans; ``spans``, all
    spans listed as kind:start:end; ``n_linked``; and ``found``, the spans as
    structs.  Null and empty texts have none.  Other columns are not read.
    """
    text = F.col("text")
    spotted = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .withColumn("version", F.xxhash64("text"))
        .withColumn("base", base_spans(text)).withColumn("weak", weak_spans(text, F.col("base"))).drop("text"),
        "secrets/parts",
    )
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("at"))
    found = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(SPANS))))
    return spotted.join(linked_parts(spotted), same, "left").select(
        F.col("id").alias(id_col),
        *(count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(found).alias("spans"),
        F.coalesce(F.size("added"), F.lit(0)).cast("long").alias("n_linked"),
        found.alias("found"),
    )
