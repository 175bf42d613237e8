r"""Personal data: fixed patterns, and identifiers that their context gives away.

Identifiers of a known form (secret keys, card numbers) are seeds. The words before a seed are a
pattern, the codes that follow a pattern its instances. Patterns are scored by how many of their
instances are known, instances by their best pattern, a few times over; codes of any form that
follow a high-scoring pattern are then identifiers too. Seeds and identifiers count wherever they
occur, whatever comes before them.

All steps are built-in SQL functions. Regular expressions are written so that a long run of
characters is read once: a match starts only where a run starts, and never gives back what it took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bilby.llm.expressions import let, text_key
from bilby.session import materialize

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
# Runs of fewer than 13 digits can't be cards, and leaving them out moves no other match.
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone", "context"]

# A code: at least six letters, digits, - or _ in a row, with a digit among them.
CODE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
# Up to two words before a code, with the marks that touch it.
CONTEXT = r"(?:\S+\s+){0,2}\S*$"
CONTEXT_CHARS = 48
SEED = r"^(?=.*[a-f])(?=.*[0-9])[0-9a-f]{32,}$"
ROUNDS = 3
MIN_INSTANCES = 5
MIN_SCORE = 0.7


def matches(text: Column, pattern: str, extra=None) -> Column:
    """Matches as structs of ``start``, ``end`` (exclusive, in characters) and ``found``.

    ``extra`` adds a column made from the text between a match and the one before it.
    """
    def place(gaps: Column, found: Column) -> Column:
        def add(state: Column, i: Column) -> Column:
            gap, hit = F.get(gaps, i), F.get(found, i)
            start = state["at"] + F.length(gap)
            more = [extra(gap).alias("extra")] if extra else []
            row = F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("found"), *more)
            return F.struct((start + F.length(hit)).alias("at"), F.concat(state["rows"], F.array(row)).alias("rows"))
        kind = "array<struct<start: int, end: int, found: string" + (", extra: string" if extra else "") + ">>"
        none = F.array().cast(kind)
        return F.when(F.size(found) > 0, F.aggregate(
            F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), none.alias("rows")), add, lambda s: s["rows"])).otherwise(none)
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: let(
        F.when(F.size(found) > 0, F.split(text, pattern, -1)), lambda gaps: place(gaps, found)))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: from the right, every second digit counts double."""
    def value(i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def base_spans(text: Column) -> Column:
    """Struct of an array of ``start, end`` for each fixed kind. Texts that lack a kind's characters cost little."""
    def spans(pattern: str, sign: Column, keep) -> Column:
        found = F.filter(matches(text, pattern), lambda m: keep(m["found"]))
        return F.coalesce(F.when(sign, F.transform(found, lambda m: F.struct(m["start"], m["end"]))),
                          F.array().cast("array<struct<start: int, end: int>>"))
    count = lambda found: F.length(_digits(found))
    return F.struct(
        spans(EMAIL, F.contains(text, F.lit("@")), lambda m: F.lit(True)).alias("email"),
        spans(IP, text.rlike(r"[0-9]\.[0-9]"), lambda m: F.forall(
            F.split(m, r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))) <= 3) & F.forall(
            F.split(m, r"\."), lambda x: F.right(x, F.lit(4)).cast("int") <= 255)).alias("ip"),
        spans(CARD, text.rlike(CARD), lambda m: (count(m) <= 19) & passes_luhn(_digits(m))).alias("card"),
        spans(PHONE, F.contains(text, F.lit("+")), lambda m: count(m).between(9, 15)).alias("phone"))


def coded_contexts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each code of each text: ``text_key``, ``start``, ``end``, ``pattern``, ``instance`` (hashes) and ``seed``.

    A code without words before it has no pattern.
    """
    before = lambda gap: F.regexp_extract(F.lower(F.right(gap, F.lit(CONTEXT_CHARS))), CONTEXT, 0)
    codes = docs.filter(F.col(text).rlike(CODE)).select(
        text_key(F.col(text)).alias("text_key"), F.inline(matches(F.col(text), CODE, before)))
    card = F.col("found").rlike("^[0-9]{13,19}$") & passes_luhn(F.col("found"))
    return codes.select(
        "text_key", "start", "end", F.when(F.trim("extra") != "", F.xxhash64("extra")).alias("pattern"), F.xxhash64("found").alias("instance"),
        (F.col("found").rlike(SEED) | card).alias("seed"))


def confident_patterns(codes: DataFrame) -> DataFrame:
    """Patterns with at least ``MIN_INSTANCES`` different instances and a score of ``MIN_SCORE``.

    A pattern's score is the mean of its instances' scores. A seed scores 1, any other instance
    as its best pattern did a round before, at first 0.
    """
    edges = materialize(codes.filter("pattern is not null").groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "edges")
    common = edges.groupBy("pattern").count().filter(F.col("count") >= MIN_INSTANCES).select("pattern")
    edges = materialize(edges.join(common, "pattern"), "edges")
    score = F.when(F.col("seed"), 1.0)
    patterns = edges.groupBy("pattern").agg(F.avg(F.coalesce(score, F.lit(0.0))).alias("score"))
    for _ in range(ROUNDS - 1):
        patterns = materialize(patterns, "patterns")
        known = edges.join(patterns, "pattern").groupBy("instance").agg(F.max("score").alias("score"))
        patterns = edges.join(known, "instance").groupBy("pattern").agg(
            F.avg(F.coalesce(score, F.col("score"))).alias("score"))
    return patterns.filter(F.col("score") >= MIN_SCORE).select("pattern")


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal``: per kind of ``KINDS`` an array of ``start, end``, sorted.

    Spans from context that overlap a fixed one are left out. A null text has no spans.
    """
    codes = materialize(coded_contexts(docs, text), "codes")
    known = codes.join(materialize(confident_patterns(codes), "patterns"), "pattern").select("instance")
    known = materialize(known.union(codes.filter("seed").select("instance")).distinct(), "instances")
    found = materialize(codes.join(known, "instance")
                        .groupBy(F.col("text_key").alias("__personal_key"))
                        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("__personal_context")), "found")
    joined = docs.join(found, text_key(F.col(text)) == F.col("__personal_key"), "left").drop("__personal_key")

    def combine(base: Column) -> Column:
        fixed = F.concat(*[base[k] for k in KINDS[:-1]])
        free = F.filter(F.coalesce("__personal_context", F.array().cast("array<struct<start: int, end: int>>")), lambda c: ~F.exists(
            fixed, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
        return F.struct(*[base[k].alias(k) for k in KINDS[:-1]], free.alias("context"))
    return joined.withColumn("personal", let(base_spans(F.coalesce(text, F.lit(""))), combine)).drop("__personal_context")


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each fixed kind, their digest, and all spans as text."""
    named = lambda k: F.transform(F.col(f"personal.{k}"), lambda s: F.concat_ws(":", F.lit(k), s["start"], s["end"]))
    base = F.concat(*[named(k) for k in KINDS[:-1]])
    return personal_data(docs.select("doc_id", "text")).select(
        "doc_id", *[F.size(f"personal.{k}").cast("long").alias(f"n_{k}") for k in KINDS[:-1]],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(F.concat(base, named("context")), ",").alias("spans"))
