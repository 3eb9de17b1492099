"""Packed id lists: their names from a catalog, and sorted text lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.text import split_ids


def known_ids(col: Column) -> Column:
    """Parsed ids of a packed list, unparseable items dropped; NULL list gives []."""
    return F.coalesce(F.filter(split_ids(col), lambda x: x.isNotNull()),
                      F.array().cast("array<int>"))


def listed_names(rows: DataFrame, col: str, catalog: DataFrame, name: str,
                 key: str = "topping_id", value: str = "topping_name") -> DataFrame:
    """Per distinct packed list in `col`: the names of its known ids in list order, as array `name`.

    Lists without a known id have no row.  Only distinct lists are taken apart,
    and the catalog may be of any size.
    """
    ids = rows.select(col).where(F.col(col).isNotNull()).distinct().select(
        col, F.posexplode(known_ids(F.col(col))).alias("_at", key))
    known = ids.join(catalog.select(key, value), key).where(F.col(value).isNotNull())
    ordered = F.sort_array(F.collect_list(F.struct("_at", value)))
    return known.groupBy(col).agg(ordered[value].alias(name))


def with_listed_names(rows: DataFrame, col: str, spread: str, catalog: DataFrame, name: str) -> DataFrame:
    """Add array `name` to every row: the names of its packed list in `col`, NULL if it has none.

    Rows pass by a table of the distinct lists and are never sorted, however many share a list.
    Rows without a list would all meet in one task, so each looks up a text made of its `spread`
    column instead, which is no list of ids and finds nothing.
    """
    names = listed_names(rows, col, catalog, name).withColumnRenamed(col, "_list").hint("shuffle_hash")
    wanted = F.coalesce(F.col(col), F.concat(F.lit("none "), F.col(spread).cast("string")))
    return rows.join(names, wanted == F.col("_list"), "left").drop("_list")


def sorted_text(items: Column, sep: str = ", ") -> Column:
    """Join struct(name, text) items ordered by name ignoring case, then exact name."""
    keyed = F.transform(items, lambda s: F.struct(F.lower(s["name"]).alias("k1"),
                                                  s["name"].alias("k2"), s["text"].alias("text")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["text"]), sep)
