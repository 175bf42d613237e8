"""Matching text against phrase and alias tables, by literal and case-sensitive substrings.

When a lexicon is at most ``MAX_INLINE_TERMS`` terms it is read once and compiled into literal
``contains`` tests, which run inside generated code in the scan stage. For larger ones tasks build
an Aho-Corasick automaton, which finds all terms in one pass over a text, however many there are.
Both give the same results.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bilby.functions.text import contains_any
from bilby.session import checkpoint_dir

MAX_INLINE_TERMS = 2_000
# Terms of one automaton; a larger lexicon gets several, and each text is passed to all of them.
AUTOMATON_TERMS = 1_000_000


# The last automaton by name, kept by a Python worker from task to task.
_AUTOMATA: dict[str, object] = {}


def _automaton(name: str, terms: Broadcast):
    import ahocorasick

    if name not in _AUTOMATA:
        _AUTOMATA.clear()
        built = ahocorasick.Automaton()
        for term, entities in terms.value.items():
            built.add_word(term, entities)
        built.make_automaton()
        _AUTOMATA[name] = built
    return _AUTOMATA[name]


def entities_in(text_col: str, lexicon: DataFrame, entity_col: str = "entity", term_col: str = "alias") -> Column:
    """The entities, as text and each once, with a term in the text; none for a null text.

    An empty term is in every text. Null terms and entities don't count.
    """
    terms = lexicon.select(F.col(entity_col).cast("string").alias("entity"), F.col(term_col).alias("term")).dropna().distinct()
    parts = -(-terms.count() // AUTOMATON_TERMS)
    found = [F.array().cast("array<string>")]
    for part in range(parts):
        by_term: dict[str, list[str]] = {}
        for entity, term in terms.filter(F.pmod(F.xxhash64("term"), F.lit(parts)) == part).toLocalIterator():
            by_term.setdefault(term, []).append(entity)
        always = by_term.pop("", [])
        found.append(_finder(lexicon.sparkSession.sparkContext.broadcast(by_term), always)(F.col(text_col)))
    return F.array_distinct(F.concat(*found))


def _finder(terms: Broadcast, always: list[str]):
    name = uuid.uuid4().hex

    @F.arrow_udf("array<string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(name, terms)
        for texts in batches:
            hits = []
            for text in texts.to_pylist():
                own = dict.fromkeys(always if text is not None else [])
                for _, entities in automaton.iter(text) if text and len(automaton) else ():
                    own.update(dict.fromkeys(entities))
                hits.append(list(own))
            yield pa.array(hits, pa.list_(pa.string()))
    return find


def small_lookup(df: DataFrame, cols, max_rows: int = MAX_INLINE_TERMS):
    """Rows of a lookup table, or None when it has more than ``max_rows`` rows."""
    rows = df.select(*cols).distinct().limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return sorted((tuple(r) for r in rows), key=lambda t: tuple("" if v is None else str(v) for v in t))


def phrase_terms(phrases: DataFrame, role: str):
    """Phrases of one role, as a list (None when the table is too large to inline)."""
    rows = small_lookup(phrases.filter(F.col("role") == role), ["phrase"])
    return None if rows is None else [r[0] for r in rows if r[0] is not None]


def where_any_phrase(df: DataFrame, text_col: str, phrases: DataFrame, role: str) -> DataFrame:
    """Rows whose text holds any phrase of the role (literal, case-sensitive)."""
    terms = phrase_terms(phrases, role)
    if terms is not None:
        return df.filter(contains_any(text_col, terms))
    found = entities_in(text_col, phrases.filter(F.col("role") == role).select("phrase", F.lit("any").alias("entity")), "entity", "phrase")
    return df.filter(F.size(found) > 0)


def with_row_key(df: DataFrame) -> DataFrame:
    """A ``_row`` key per input row, fixed by a checkpoint so that recomputing a lost
    partition cannot renumber rows between the two sides of a self-join."""
    checkpoint_dir(df.sparkSession)
    return df.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)


def entity_terms(lexicon: DataFrame, entity_col: str, term_col: str):
    """``{entity: [terms]}`` for an inlineable lexicon, else None."""
    rows = small_lookup(lexicon, [entity_col, term_col])
    if rows is None:
        return None
    out: dict = {}
    for entity, term in rows:
        if entity is not None and term is not None:
            out.setdefault(entity, []).append(term)
    return out


def match_lexicon(df: DataFrame, text_col: str, lexicon: DataFrame, entity_col: str = "entity",
                  term_col: str = "alias") -> DataFrame:
    """One output row per input row and entity with a term in the text."""
    return df.withColumn(entity_col, F.explode(entities_in(text_col, lexicon, entity_col, term_col)))
