"""Finding people who are listed several times despite misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.operators.components import connected_components

MAX_EDITS = 2


def _pieces(length: Column, parts: int) -> list[tuple[Column, Column]]:
    """Start (from 0) and length of each of ``parts`` pieces of a text of the given length."""
    bounds = [F.floor(length * i / parts).cast("int") for i in range(parts + 1)]
    return [(start, end - start) for start, end in zip(bounds, bounds[1:])]


def _key(length: Column, piece: int, text: Column) -> Column:
    """A short stand-in for a piece of a name of that length; equal pieces share it."""
    return F.xxhash64(length, F.lit(piece), text)


def _own_keys(name: Column, edits: int) -> Column:
    """The pieces of ``name``: one more than there may be edits, so that one of them is untouched."""
    length = F.length(name)
    return F.array(*(
        _key(length, i, F.substring(name, start + 1, size))
        for i, (start, size) in enumerate(_pieces(length, edits + 1))
    ))


def _searched_keys(name: Column, edits: int) -> Column:
    """The pieces that names of the same or a smaller length may share with ``name``, moved by no more than the edits."""
    found = []
    for shorter in range(edits + 1):
        length = F.length(name) - shorter
        for i, (start, size) in enumerate(_pieces(length, edits + 1)):
            for moved in range(-edits, edits + 1):
                key = _key(length, i, F.substring(name, start + moved + 1, size))
                found.append(F.when((length > 0) & (start + moved >= 0) & (start + moved + size <= F.length(name)), key))
    return F.array_compact(F.array_distinct(F.array(*found)))


def near_names(nodes: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs (a, b) of nodes born on the same day whose names are at most ``max_edits`` edits apart; a pair may repeat."""
    own = nodes.select("birth_date", F.explode(_own_keys(F.col("name"), max_edits)).alias("key"), F.col("node").alias("a"), F.col("name").alias("one"))
    searched = nodes.select("birth_date", F.explode(_searched_keys(F.col("name"), max_edits)).alias("key"), F.col("node").alias("b"), F.col("name").alias("other"))
    # Spark takes the searched pieces for no more rows than there are names and would broadcast them.
    return own.join(searched.hint("merge"), ["birth_date", "key"]).where(F.col("a") != F.col("b")).where(F.levenshtein("one", "other", max_edits) >= 0).select("a", "b")


def match_people(listings: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Give every listing the person it belongs to: listing, person (that person's smallest listing), n_listings.

    ``listings`` has listing (unique), firstnme, lastname and birth_date.  Two
    match when they were born on the same day and their full names, case aside,
    are at most ``max_edits`` edits apart; a chain of matches is one person.  Equal
    names are one node.  Names are compared only if they share a piece that the
    edits can have left alone, so no pair is missed and few others are tried.
    Listings without a name or a birth date match nothing.
    """
    named = listings.select("listing", "birth_date", F.lower(F.concat("firstnme", F.lit(" "), "lastname")).alias("name"))
    nodes = named.where("name is not null and birth_date is not null").groupBy("birth_date", "name").agg(F.min("listing").alias("node"))
    near = near_names(nodes, max_edits)
    roots = connected_components(near.distinct())
    people = named.join(nodes, ["birth_date", "name"], "left").join(roots, "node", "left").select("listing", F.coalesce("root", "node", "listing").alias("person"))
    return people.join(people.groupBy("person").agg(F.count("*").alias("n_listings")), "person").select("listing", "person", "n_listings")
