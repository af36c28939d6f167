"""Subject scores: JSON array of ``{"subject", "score"}`` objects <-> stored map.

The intake carries scores as an array of objects.  Every element must be an
object, otherwise the whole list counts as empty.  A missing or non-string
subject becomes ``""`` and a missing or non-integral score ``-1``.  When a subject
occurs more than once the last element wins.  The stored form is a
``map<string,int>``; reading it back yields pairs sorted by subject.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusflow.functions.json_values import computed_once, int_or_default, string_or_default
from campusflow.schema import INT_DEFAULT, STRING_DEFAULT

SCORE_PAIR_TYPE = "struct<subject:string,score:int>"


# How Spark names the layout of a list in which each subject is text and each score a whole number, or missing.
_PLAIN_LAYOUT = "ARRAY<OBJECT<score: BIGINT, subject: STRING>>"


def _pairs(items: Column, subject: Callable[[Column], Column], score: Callable[[Column], Column]) -> Column:
    """(subject, score) structs from an array of objects; NULL if one element has no fields to read."""
    return computed_once(items, lambda read: F.when(F.forall(read, lambda x: x.isNotNull()), F.transform(read, lambda x: F.struct(
        subject(x.getField("subject")).alias("subject"), score(x.getField("score")).alias("score")))))


def score_pairs_checked(v: Column) -> Column:
    """Array of (subject, score) structs in input order; NULL unless all elements are objects.

    A list of the usual layout is read at once as what it holds; in any other, each value's type is checked.
    """
    def read(list_: Column) -> Column:
        plain = _pairs(F.try_variant_get(list_, "$", "array<struct<subject:string,score:bigint>>"),
                       lambda s: F.coalesce(s, F.lit(STRING_DEFAULT)), lambda n: F.coalesce(n.try_cast("int"), F.lit(INT_DEFAULT)))
        mixed = _pairs(F.try_variant_get(list_, "$", "array<struct<subject:variant,score:variant>>"), string_or_default, int_or_default)
        return F.when(F.schema_of_variant(list_) == _PLAIN_LAYOUT, plain).otherwise(mixed)

    return computed_once(v, read)


def sorted_last_first(pairs: Column) -> Column:
    """Pairs tagged with their negated position and sorted: per subject, the last comes first."""
    tagged = F.transform(pairs, lambda p, i: F.struct(
        p.getField("subject").alias("subject"),
        (-i).alias("neg_pos"),
        p.getField("score").alias("score"),
    ))
    return F.sort_array(tagged)


def first_per_subject_map(ordered: Column) -> Column:
    """Map from :func:`sorted_last_first` output, keeping the first pair of each subject run."""
    def begins_run(pair: Column, place: Column) -> Column:
        return (place == 0) | (F.get(ordered, place - 1).getField("subject") != pair.getField("subject"))

    return F.map_from_entries(F.transform(F.filter(ordered, begins_run), lambda p: F.struct(
        p.getField("subject").alias("subject"), p.getField("score").alias("score"))))


def pairs_to_map(pairs: Column) -> Column:
    """Map subject -> score where the last pair of a repeated subject wins.

    Where subjects repeat, pairs are tagged with their negated position and sorted, so within
    each subject the last occurrence comes first; the first pair of every subject run is kept.
    The map's entries come out sorted by subject.  O(n log n) per record.
    """
    def as_map(p: Column) -> Column:
        return (F.when(F.size(F.array_distinct(p.getField("subject"))) == F.size(p), F.map_from_entries(F.sort_array(p)))
                .otherwise(computed_once(sorted_last_first(p), first_per_subject_map)))

    return computed_once(pairs, as_map)


def scores_or_empty(v: Column) -> Column:
    """The stored scores map of a JSON ``scores`` value; empty when it is not valid."""
    return F.coalesce(pairs_to_map(score_pairs_checked(v)), F.create_map().cast("map<string,int>"))


def map_to_sorted_pairs(m: Column) -> Column:
    """Stored map -> array of (subject, score) pairs sorted by subject code point."""
    return F.array_sort(F.map_entries(m)).cast(f"array<{SCORE_PAIR_TYPE}>")
