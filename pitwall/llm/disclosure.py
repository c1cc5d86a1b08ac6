"""Find personal data, and the terms that reveal it though they look harmless."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.spans import SPANS, apart_from, count_of, let, listed, matches, matches_of, total
from pitwall.session import materialize

#: Patterns by kind.  Possessive quantifiers and checks of the character before keep
#: long runs of letters or digits from being tried at every position.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What replaces each kind in a cleaned text.
LABELS = {"email": "[EMAIL]", "ip": "[ADDRESS]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}

#: What separates terms: anything but letters, their marks, digits and underscores.
APART = r"[^\p{L}\p{M}\p{N}_]"

#: Code points on either side of an entity that count as its context.
CONTEXT = 100
#: Different contexts in which a term must stand by an entity.
SUPPORT = 3
#: Share of an entity's information that a term may give away.
THRESHOLD = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right is doubled and its digits added."""
    return let(F.reverse(_digits(value)), lambda d: total(F.transform(
        F.sequence(F.lit(1), F.length(d)),
        lambda i: let(F.substring(d, i, F.lit(1)).cast("int") * (2 - i % 2), lambda x: F.when(x > 9, x - 9).otherwise(x)),
    )) % 10 == 0)


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$"),
    "card": lambda v: F.when(F.length(_digits(v)).between(12, 19), _luhn(v)).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def base_spans(text: Column) -> Column:
    """Emails, IPv4 addresses, payment cards and phone numbers of a text, by start."""
    return matches_of(text, PATTERNS, VALID)


def _contexts(text: Column, base: Column) -> Column:
    """Each span's text with what stands around it."""
    return F.transform(base, lambda s: F.struct(
        F.lower(s["value"]).alias("entity"),
        F.lower(F.concat_ws(
            " ",
            F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))),
            F.substring(text, s["end"] + 1, F.lit(CONTEXT)),
        )).alias("context"),
    ))


def revealing_terms(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Which texts (id, version) hold terms that disclose a protected entity: (id, version, terms).

    An entity is the text of a base span.  A term t discloses an entity e if
    their pointwise mutual information reaches ``THRESHOLD`` of what the entity
    itself tells: PMI(t; e) >= THRESHOLD * -log p(e).  All probabilities are shares
    of the different texts, so copies of a text change nothing.  A term needs
    ``SUPPORT`` different contexts.  An entity that stands in every text tells
    nothing, and so does what stands by it.
    """
    words = lambda text: F.explode(F.array_remove(F.array_distinct(F.split(text, f"{APART}+")), ""))
    counts = lambda name: (F.count_distinct(F.xxhash64("context")).alias("contexts"), F.count_distinct("version").alias(name))
    near = contexts.select("version", F.explode("contexts").alias("c")).select("version", "c.*").distinct()
    often = near.groupBy("entity").agg(*counts("holders")).where(F.col("contexts") >= SUPPORT).drop("contexts")
    joint = materialize(
        near.join(often, "entity")
        .select("entity", "holders", "version", F.xxhash64("context").alias("context"), words(F.col("context")).alias("term"))
        .groupBy("entity", "holders", "term").agg(*counts("together"))
        .where(F.col("contexts") >= SUPPORT),
        "disclosure/terms",
    )
    known = (
        texts.select("text").distinct().select(words(F.lower("text")).alias("term"))
        .groupBy("term").agg(F.count("*").alias("texts"))
    )
    n = F.lit(float(max(1, contexts.select("version").distinct().count())))
    shown = materialize(
        joint.join(known, "term").where(F.col("holders") < n).where(
            F.log(F.col("together") * n / (F.col("texts") * F.col("holders")))
            >= THRESHOLD * F.log(n / F.col("holders"))
        ).select("term").distinct(),
        "disclosure/shown",
    )
    held = texts.select("id", "version", words(F.lower("text")).alias("term")).join(shown, "term", "left_semi")
    return held.groupBy("id", "version").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every whole text, with the terms that reveal it.

    Returns one row per input row: ``id_col``; counts ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``; ``base_sha256``, the hash of the listed base spans;
    ``spans``, all spans listed as kind:start:end; ``n_term``; and ``found``, the
    spans as structs, for ``redacted``.  Terms inside a base span are not listed again.
    Null and empty texts have none.  Other
    columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn(
        "version", F.xxhash64("text"))
    based = materialize(
        texts.withColumn("base", base_spans(F.col("text")))
        .withColumn("contexts", _contexts(F.col("text"), F.col("base"))).drop("text"),
        "disclosure/base",
    )
    terms = materialize(revealing_terms(texts, based), "disclosure/found")
    known = terms.select(F.col("id").alias("of"), F.col("version").alias("at"), "terms")
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("at"))
    found = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(SPANS))))
    inside = APART.replace("[^", "[")
    pattern = F.concat(F.lit(f"(?iu)(?<!{inside})(?:"), F.array_join("terms", "|"), F.lit(f")(?!{inside})"))
    added = (
        texts.join(known, same).select("of", "at", matches(F.col("text"), pattern, "term", len(PATTERNS)).alias("added"))
        .dropDuplicates(["of", "at"])
    )
    return based.join(added, same, "left").withColumn("added", apart_from(F.col("added"), F.col("base"))).select(
        F.col("id").alias(id_col),
        *(count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(found).alias("spans"),
        F.coalesce(F.size("added"), F.lit(0)).cast("long").alias("n_term"),
        found.alias("found"),
    )


def redacted(text: Column, found: Column) -> Column:
    """The text with every span generalised to the label of its kind; overlapping spans go together."""
    label = F.create_map(*(F.lit(x) for pair in LABELS.items() for x in pair))
    ends = lambda i: F.array_max(F.concat(F.array(F.lit(0)), F.transform(F.slice(found, F.lit(1), i), lambda s: s["end"])))
    pieces = F.transform(found, lambda s, i: let(ends(i), lambda end: F.concat(
        F.substring(text, end + 1, F.greatest(s["start"] - end, F.lit(0))),
        F.when(s["start"] >= end, label[s["kind"]]).otherwise(""))))
    rest = let(ends(F.size(found)), lambda end: F.substring(text, end + 1, F.length(text)))
    return F.concat(F.array_join(pieces, ""), rest)
